"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable, Mapping


def format_each(template: str, names: Iterable[str]) -> str:
    """Substitute each name into ``template`` and join the results with commas."""
    return ", ".join(template.replace("{}", name) for name in names)


def finite(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = finite(f"try_cast(trim({text}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def day(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {text} NOT LIKE '0000%' THEN try_cast({text} AS DATE) END"""


def month(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{6}}([.]0)?') AND {text} NOT LIKE '0000%'
        THEN try_cast(substr({text}, 1, 4) || '-' || substr({text}, 5, 2) || '-01' AS DATE) END"""


def pad_zip(code: str) -> str:
    return f"repeat('0', 5 - length({code})) || nullif({code}, '')"


def extract_zip(label: str) -> str:
    return f"nullif(regexp_extract({label}, '[0-9]{{5,}}'), '')"


def extract_state(name: str) -> str:
    return f"CASE WHEN contains({name}, ', ') THEN trim(string_split({name}, ', ')[-1], ' ') END"


def split_lines(text: str) -> str:
    return rf"regexp_split_to_array({text}, '\r?\n')"


def split_fields(line: str, separator: str) -> str:
    """Split a delimited line into unquoted fields, converting empty fields to null."""
    return f"""list_transform(
        regexp_extract_all(
            {line} || '{separator}', '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"'
                                  THEN replace(field[2:-2], '""', '"') ELSE field END, ''))"""


def format_magnitude(value: str, decimals: int, grouped: bool = True) -> str:
    """Format ``abs(value)``, rounding to six places and then half-to-even to ``decimals``."""
    millionths = f"CAST(round(abs({value}) * 1e6) AS HUGEINT)"
    divisor = 10 ** (6 - decimals)
    rounded = f"({millionths} + {divisor // 2} - 1 + {millionths} // {divisor} % 2) // {divisor}"
    return f"format('{{:{',' if grouped else ''}.{decimals}f}}', ({rounded}) / {10**decimals})"


def sign_prefix(value: str, non_negative: str, negative: str = "-") -> str:
    return (
        f"CASE WHEN round({value}, 6) < 0 THEN '{negative}' ELSE '{non_negative}' END"
    )


def roll_up(source_sql: str, keys: str, name: str, measures: Iterable[str]) -> str:
    """Aggregate the latest name, means and month count for keys with at least two months."""
    return f"""
    SELECT {keys},
           first({name} ORDER BY period DESC, {name} DESC) FILTER ({name} IS NOT NULL) AS {name},
           {format_each("avg({}) AS {}", measures)}, count(DISTINCT period) AS data_months
    FROM ({source_sql}) GROUP BY {keys} HAVING count(DISTINCT period) >= 2"""


def with_heat_score(
    markets_sql: str, weights: Mapping[str, float], partition_by: str = ""
) -> str:
    """Add ``heat_score`` to ``markets_sql``; ``partition_by`` is an optional PARTITION BY clause."""
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in weights)
    bounds = ", ".join(
        f"quantile_cont({name}, {quantile}) FILTER ({not_null}) OVER ({partition_by}) AS {name}_{suffix}"
        for name in weights
        for suffix, quantile in (("lo", 0.01), ("hi", 0.99))
    )
    weighted_sum = " + ".join(
        f"""({weight}) * CASE WHEN {name}_hi - {name}_lo <= 1e-12 * abs({name}_hi) THEN 0 ELSE
            (least(greatest({name}, {name}_lo), {name}_hi) - {name}_lo) / ({name}_hi - {name}_lo)
            END"""
        for name, weight in weights.items()
    )
    return f"""
    SELECT * EXCLUDE (total, {format_each("{}_lo, {}_hi", weights)}),
           100 * (total - min(total) OVER everyone)
               / (max(total) OVER everyone - min(total) OVER everyone + 1e-9) AS heat_score
    FROM (SELECT *, CASE WHEN {not_null} THEN {weighted_sum} END AS total
          FROM (SELECT *, {bounds} FROM ({markets_sql})))
    WINDOW everyone AS ({partition_by})"""


def top_n_by_heat(scores: str, count: int, key: str = "zip") -> str:
    return f"""
    SELECT *, CAST(row_number() OVER (ORDER BY round(heat_score, 6) DESC, {key}) AS INT) AS position
    FROM ({scores}) WHERE heat_score IS NOT NULL QUALIFY position <= {count}"""
