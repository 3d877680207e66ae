"""DuckDB reference SQL for the shared text, number and rounding rules.

Each package has a module like this one that defines its jobs' expected output in straightforward
SQL, without regard for scalability. Only the tests use these queries, to verify the Spark jobs.
"""

SPACE = r"[\t-\r\x{85}\p{Z}]"


def over(query: str, **ctes: str) -> str:
    """Build a complete statement from a query and the named CTEs it reads."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({query})"


def let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def title_case(text: str) -> str:
    runs = rf"regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+')"
    title_cased = f"list_transform({runs}, lambda run: upper(run[1]) || lower(run[2:]))"
    return f"list_reduce({title_cased}, lambda done, run: done || run, '')"


def _eval_scaled_digits(text: str, scale: int, result_expr: str) -> str:
    """Evaluate `result_expr` on a number multiplied by 10^scale.

    The expression can reference the integer part as `n.whole` and the fraction digits as `n.rest`.
    """
    parts = (
        rf"regexp_extract({strip(text)}, '^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$',"
        " ['sign', 'before', 'after', 'power'])"
    )
    decimal_pos = (
        f"length(p.before) + coalesce(try_cast(p.power AS DOUBLE), 0) + {scale}"
    )
    split = """{
        'whole': try_cast(p.sign || '0' || rpad(p.before || p.after, cut, '0') AS HUGEINT),
        'rest': substr(p.before || p.after, cut + 1)}"""
    value = let(
        "cut",
        f"least(greatest({decimal_pos}, 0), 400)::INT",
        let("n", split, result_expr),
    )
    return let("p", parts, f"CASE WHEN p.before || p.after <> '' THEN {value} END")


def to_key(text: str) -> str:
    return _eval_scaled_digits(text, 0, "try_cast(n.whole AS BIGINT)")


def to_integer(text: str) -> str:
    integer_expr = (
        "CASE WHEN trim(n.rest, '0') = '' THEN try_cast(n.whole AS BIGINT) END"
    )
    return _eval_scaled_digits(text, 0, integer_expr)


def to_money(text: str, power_of_ten: int = 0) -> str:
    cents = "try_cast(sign(n.whole) * ((abs(n.whole) + 5) // 10) AS DECIMAL(18,0))"
    return _eval_scaled_digits(
        text, power_of_ten + 3, f"({cents} * 0.01)::DECIMAL(18,2)"
    )


def to_double(text: str) -> str:
    is_number = (
        r"regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    )
    value = "try_cast(t AS DOUBLE)"
    return let(
        "t",
        strip(text),
        f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END",
    )


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Divide monetary or integer values using integer arithmetic, rounding half away from zero."""
    dividend = f"(({numerator})::DECIMAL(36,2) * 100)::HUGEINT * {10**scale}"
    divisor = f"nullif((({denominator})::DECIMAL(36,2) * 100)::HUGEINT, 0)"
    unscaled = (
        f"sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(({unscaled})::DECIMAL(30,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def percent(
    numerator: str, denominator: str, precision: int = 5, scale: int = 2
) -> str:
    return ratio(f"100 * ({numerator})", denominator, precision, scale)


def mean(amount: str) -> str:
    return ratio(f"sum({amount})", f"count({amount})", 22, 6)


def total(amount: str) -> str:
    return f"sum({amount})::DECIMAL(28,2)"


def total_or_zero(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(28,2)"
