"""The batch jobs, one function ``job(spark, folder)`` each, grouped by equipment class and
domain, with their reference SQL beside them (``*_sql`` modules)."""
