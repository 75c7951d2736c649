"""DuckDB SQL fragments shared by the reference implementations of the jobs."""

DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def render_each(template: str, names: tuple[str, ...], separator: str = ", ") -> str:
    """Render ``template`` per name and join the results; ``{0}`` is the name, ``{1}`` its 1-based position."""
    return separator.join(
        template.format(name, position) for position, name in enumerate(names, 1)
    )


def parse_number(expr: str) -> str:
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND isfinite({value}) THEN {value} END"


def year(expr: str) -> str:
    return f"CASE WHEN abs({parse_number(expr)}) < 1e9 THEN trunc({parse_number(expr)})::INTEGER END"


def round_half_even(expr: str, places: int) -> str:
    return f"round_even(round(({expr}) * 1e{places}, {9 - places}), 0) / 1e{places}"


def parse_json_number(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN ({expr})::DOUBLE END"


def parse_json_number_array(expr: str, path: str) -> str:
    """Build SQL that parses the JSON array at ``path`` into a list; non-numbers and non-arrays yield null."""
    array = f"CASE WHEN json_valid({expr}) THEN {expr} END::JSON -> '{path}'"
    items = f"[{parse_json_number('item')} FOR item IN ({array})::JSON[]]"
    return f"CASE WHEN json_type({array}) = 'ARRAY' THEN {items} END"
