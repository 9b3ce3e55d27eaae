"""Column-expression helpers shared by the operators."""

from quarry.functions.strings import (
    java_split,
    java_trim,
    render_list,
    split_fields,
    strip_control,
)
from quarry.functions.keys import hash_unit

__all__ = [
    "hash_unit",
    "java_split",
    "java_trim",
    "render_list",
    "split_fields",
    "strip_control",
]
