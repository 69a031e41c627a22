"""Writers for text outputs and their matching readers."""

from quarry.sinks.text import (
    parse_tuple_line,
    read_key_values,
    read_tuples,
    tuple_line,
    write_adjacency,
    write_key_values,
    write_rank_folder,
    write_tuples,
)

__all__ = [
    "parse_tuple_line",
    "read_key_values",
    "read_tuples",
    "tuple_line",
    "write_adjacency",
    "write_key_values",
    "write_rank_folder",
    "write_tuples",
]
