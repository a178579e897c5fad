"""Percentage, rounding and date helpers. Each function takes and returns Spark SQL expressions."""

MICROSECONDS_PER_DAY = 86_400_000_000


def percent_of_total(count: str, total: str) -> str:
    """Return ``count`` as a percentage of ``total``, or null if the total is 0.

    Multiply before dividing: floating-point rounding determines which percentages tie in a rank test.
    """
    return f"try_divide(100D * ({count}), {total})"


def rounded_quotient(numerator: str, denominator: str, times: int = 1) -> str:
    """Round ``times * numerator / denominator`` to two decimals, half away from zero; null if the denominator is 0.

    Both operands must be integers. Integer arithmetic is used because doubles cannot represent most ties exactly.
    Slower decimal arithmetic is used only where 64-bit integers would overflow.
    """

    def build_hundredths_expr(sql_type: str) -> str:
        abs_num, abs_denom = (
            f"abs(CAST({operand} AS {sql_type}))"
            for operand in (numerator, denominator)
        )
        dividend = f"({200 * times} * {abs_num} + {abs_denom})"
        divisor = f"(2 * {abs_denom})"
        if sql_type == "bigint":
            return f"double({dividend} div {divisor})"
        return f"double(({dividend} - {dividend} % {divisor}) / {divisor})"

    limit = 2**62 // (200 * times)
    fits_bigint = f"{numerator} BETWEEN -{limit} AND {limit} AND {denominator} BETWEEN -{limit} AND {limit}"
    magnitude = f"IF({fits_bigint}, {build_hundredths_expr('bigint')}, {build_hundredths_expr('decimal(38, 0)')})"
    # Adding 0 normalizes -0.0 to 0.0 when a small negative quotient rounds to zero.
    return f"IF({denominator} = 0, NULL, sign({numerator}) * sign({denominator}) * {magnitude} / 100 + 0D)"


def round_half_even(value: str) -> str:
    """Round a double to two decimals as NumPy does: scale, round half to even, then scale back."""
    return f"rint(({value}) * 100) / 100"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"{micros} - pmod({micros}, {MICROSECONDS_PER_DAY})"
    return f"date_from_unix_date(int(({midnight_micros}) div {MICROSECONDS_PER_DAY}))"
