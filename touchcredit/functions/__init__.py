"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from touchcredit.functions.channels import RESERVED_STATES, resolve_channel, strip_space
from touchcredit.functions.rounding import half_up_ratio, round_half_up

__all__ = ["RESERVED_STATES", "resolve_channel", "strip_space", "half_up_ratio", "round_half_up"]
