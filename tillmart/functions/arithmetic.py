"""Exact arithmetic on units and money.

Ranks and thresholds are sensitive to floating-point error, so totals must not depend on row order.

Money is stored as decimals. Units are doubles with a fixed resolution: four decimal places in the
source, and 1/60 of that after a week of one to seven days is scaled to seven. They are summed as
scaled integers (fixed point). Sums across products use decimals, which are exact for any total, and
are cast to double last. Per-product sums cover most rows and use doubles, which are faster and
still exact at that magnitude.
"""

from decimal import Decimal

from tillmart.functions.sql import case_when, literal

MONEY = "DECIMAL(18, 4)"
MONEY_TOTAL = "DECIMAL(28, 4)"

# Fixed-point scale factors (the ``steps`` argument) for source units and adjusted units.
UNIT_SCALE = "1e4"
ADJUSTED_SCALE = "6e5"


def sum_units(units: str, where: str | None = None, steps: str = UNIT_SCALE) -> str:
    """Return the exact sum of units over rows matching ``where``, or null if none match."""
    return scaled_to_units(sum_scaled_units(units, where, steps), steps)


def sum_scaled_units(
    units: str, where: str | None = None, steps: str = UNIT_SCALE
) -> str:
    """Return ``sum_units`` as a scaled decimal integer, for subtotals that are re-aggregated."""
    return f"sum(CAST(bigint(rint({units} * {steps})) AS DECIMAL(20, 0))){_filter_clause(where)}"


def scaled_to_units(scaled_total: str, steps: str = UNIT_SCALE) -> str:
    """Convert a scaled decimal integer back to units."""
    if steps == UNIT_SCALE:
        return f"double(CAST({scaled_total} AS DECIMAL(32, 0)) * 0.0001)"
    return f"(double({scaled_total}) / {steps})"


def sum_product_units(
    units: str, where: str | None = None, steps: str = UNIT_SCALE
) -> str:
    """Return ``sum_units`` for a single product; exact up to a scaled total of 2^53."""
    return f"(sum(rint({units} * {steps})){_filter_clause(where)} / {steps})"


def sum_money(amount: str, where: str | None = None) -> str:
    """Return the sum of ``amount`` over rows matching ``where``, or null if none match."""
    return f"CAST(sum({amount}){_filter_clause(where)} AS {MONEY_TOTAL})"


def or_zero(number: str) -> str:
    """Return ``number``, or 0 if it is null."""
    return f"coalesce({number}, 0)"


def units_change(new: str, old: str, steps: str = UNIT_SCALE) -> str:
    """Return ``new - old`` without floating-point error."""
    return f"((rint({new} * {steps}) - rint({old} * {steps})) / {steps})"


def safe_divide(numerator: str, divisor: str) -> str:
    """Divide as doubles, returning null if the divisor is 0 or either operand is null."""
    return f"try_divide(double({numerator}), double({divisor}))"


def units_growth(new: str, old: str) -> str:
    """Return the change in units as a fraction of ``old``."""
    return safe_divide(units_change(new, old), old)


def money_growth(new: str, old: str) -> str:
    """Return the change in a monetary amount as a fraction of ``old``."""
    return safe_divide(f"{new} - {old}", old)


def round_for_comparison(ratio: str) -> str:
    """Round a ratio to nine decimals so that floating-point error cannot affect a comparison."""
    return f"round({ratio}, 9)"


def ceil_share_of_count(share: float, count: str) -> str:
    """Return ``ceil(share * count)`` using decimals. With doubles, 7% of 100 would give 8."""
    return f"ceil({literal(Decimal(str(share)))} * {count})"


def exact_value(units: str, price: str) -> str:
    """Multiply units by a decimal price, keeping all eight decimal places."""
    # Casting via a scaled integer is several times faster than casting the double directly.
    price_per_scaled_unit = f"CAST({price} * 0.0001 AS DECIMAL(18, 8))"
    return f"CAST({to_scaled_int(units)} AS DECIMAL(19, 0)) * {price_per_scaled_unit}"


def to_money(amount: str, money_type: str = MONEY) -> str:
    """Cast a non-null amount to ``money_type``. Overflow fails the job even without ANSI mode."""
    overflow_error = f"raise_error('A sales value does not fit {money_type}')"
    return f"coalesce(try_cast({amount} AS {money_type}), {overflow_error})"


def rounded_value(units: str, price: str, money_type: str = MONEY) -> str:
    """Multiply units by a decimal price and round once to four decimals; null if price is null."""
    return case_when(
        [(f"{price} IS NOT NULL", to_money(exact_value(units, price), money_type))]
    )


def full_week_units(units: str, n_days: str) -> str:
    """Scale the units of a week of ``n_days`` to seven days."""
    return f"(rint({units} * {UNIT_SCALE}) * 7 / ({n_days} * {UNIT_SCALE}))"


def full_week_value(amount: str, n_days: str) -> str:
    """Scale the ``exact_value`` of a week of ``n_days`` to seven days, rounding only at the end."""
    # Narrow decimal types leave Spark enough precision to divide without intermediate rounding.
    return to_money(
        f"try_cast({amount} AS DECIMAL(24, 8)) * 7 / CAST({n_days} AS DECIMAL(1, 0))"
    )


def to_scaled_int(number: str) -> str:
    """Convert a number with four decimal places to an integer scaled by 10,000."""
    return f"bigint(rint({number} * 1e4))"


def mean_price(scaled_total: str, n_prices: str) -> str:
    """Return the mean price as money from a sum of ``to_scaled_int`` prices; null if none."""
    rounding_offset = f"if({scaled_total} < 0, -1, 1) * ({n_prices} div 2)"
    scaled_mean = f"({scaled_total} + {rounding_offset}) div greatest({n_prices}, 1)"
    return f"CAST(CAST({scaled_mean} AS DECIMAL(19, 0)) * 0.0001 AS {MONEY})"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Divide two integer-valued decimals and round to an integer, half away from zero.

    Spark's division of wide decimals first rounds to six places, so a quotient close to a half
    could otherwise be rounded the wrong way.
    """
    remainder = f"({dividend} % {divisor})"
    sign = f"if(({dividend} < 0) = ({divisor} < 0), 1, -1)"
    carry = f"if(2 * abs({remainder}) >= abs({divisor}), {sign}, 0)"
    return f"CAST(({dividend} - {remainder}) / {divisor} + {carry} AS DECIMAL(28, 0))"


def _filter_clause(where: str | None) -> str:
    return f" FILTER (WHERE {where})" if where else ""
