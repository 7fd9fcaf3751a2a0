"""Metric columns of the wide reading tables and their names on the wire.

A column's wire name is its CamelCase form: phase letters and phase pairs are upper-cased,
other parts capitalised (``a_phase_current`` -> ``APhaseCurrent``,
``ab_line_voltage`` -> ``ABLineVoltage``, ``no_1_b_capacitance_current`` ->
``No1BCapacitanceCurrent``).
"""

from __future__ import annotations

# Metric columns of MV switchgear readings, in table order.
MV_METRICS = (
    "circuit_breaker", "earth_knife", "handcart_position", "positive_active",
    "positive_reactive", "reverse_active", "reverse_reactive", "ambient_temperature",
    "a_cable_temperature", "a_lower_arm_temperature", "a_upper_arm_temperature",
    "b_cable_temperature", "b_lower_arm_temperature", "b_upper_arm_temperature",
    "c_cable_temperature", "c_lower_arm_temperature", "c_upper_arm_temperature",
    "a_phase_current", "b_phase_current", "c_phase_current",
    "ab_line_voltage", "bc_line_voltage", "ca_line_voltage", "zero_sequence_current",
    "frequency", "active_power", "reactive_power", "apparent_power",
    "active_electric_degree", "reactive_electric_degree", "line_voltage", "line_current",
    "capacitance_active_power", "capacitance_reactive_power", "reactive_power_symbol",
    "no_1_opening_voltage", "no_2_opening_voltage", "no_3_opening_voltage",
    "no_1_b_capacitance_current", "no_1_c_capacitance_current",
    "no_2_b_capacitance_current", "no_2_c_capacitance_current",
    "no_3_b_capacitance_current", "no_3_c_capacitance_current",
)
# Winding temperatures of transformer readings.
TX_METRICS = ("a_phase_temperature", "b_phase_temperature", "c_phase_temperature",
              "d_road_temperature")
# LV cabinet readings; operation_number is an integer counter.
LV_METRICS = (
    "phase_l1_current_percent", "phase_l2_current_percent", "phase_l3_current_percent",
    "phase_l1_l2_voltage", "phase_l2_l3_voltage", "phase_l3_l1_voltage",
    "active_electric_degree", "reactive_electric_degree", "power_factor", "contact_wear",
    "operation_number",
)
# Transfer-switch readings: three voltages and three currents.
ATS_METRICS = ("ua", "ub", "uc", "ia", "ib", "ic")

MV_TEMPERATURES = tuple(f"{p}_{s}_temperature" for p in "abc"
                        for s in ("cable", "lower_arm", "upper_arm"))
MV_CURRENTS = ("a_phase_current", "b_phase_current", "c_phase_current")
MV_VOLTAGES = ("ab_line_voltage", "bc_line_voltage", "ca_line_voltage")
LV_CURRENTS = ("phase_l1_current_percent", "phase_l2_current_percent",
               "phase_l3_current_percent")
LV_VOLTAGES = ("phase_l1_l2_voltage", "phase_l2_l3_voltage", "phase_l3_l1_voltage")

_UPPER_PARTS = {"a", "b", "c", "d", "ab", "bc", "ca"}


def wire_name(column: str) -> str:
    return "".join(p.upper() if p in _UPPER_PARTS else p.capitalize() for p in column.split("_"))
