"""Locale-independent display formatting for published tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "\u2014"


def round_stable(number: Column) -> Column:
    """Round to six decimals to remove floating-point noise caused by summation order.

    Ranking and formatting use the rounded value so that they do not depend on partitioning.
    """
    return F.round(number, 6)


def _format_digits(number: Column, decimals: int, grouped: bool) -> Column:
    text = F.format_number(F.bround(F.abs(round_stable(number)), decimals), decimals)
    return text if grouped else F.translate(text, ",", "")


def format_number(
    number: Column,
    decimals: int,
    *,
    grouped: bool = True,
    plus: bool = False,
    prefix: str = "",
    suffix: str = "",
) -> Column:
    """Format a number using half-even rounding.

    A plus sign is placed before ``prefix`` and a minus sign after it.
    """
    signed_prefix = F.when(round_stable(number) < 0, f"{prefix}-").otherwise(
        f"+{prefix}" if plus else prefix
    )
    return F.concat(
        signed_prefix, _format_digits(number, decimals, grouped), F.lit(suffix)
    )


def or_dash(text: Column) -> Column:
    """Replace null with an em dash."""
    return F.coalesce(text, F.lit(MISSING_TEXT))


def money_text(dollars: Column) -> Column:
    """Format an amount as whole dollars, e.g. '$1,204,300'."""
    return or_dash(format_number(dollars, 0, prefix="$"))


def change_text(fraction: Column) -> Column:
    """Format a fraction as a signed percentage, e.g. 0.042 as '+4.2%'."""
    return or_dash(
        format_number(fraction * 100, 1, grouped=False, plus=True, suffix="%")
    )


def format_indicator(value: Column, units: Column) -> Column:
    """Format an economic indicator according to its units."""
    return or_dash(
        F.when(units == "percent", format_number(value, 2, grouped=False, suffix="%"))
        .when(units == "usd", format_number(value, 0, prefix="$"))
        .when(units == "index", format_number(value, 1))
        .otherwise(format_number(value, 0))
    )


def format_indicator_change(change: Column, units: Column) -> Column:
    """Format an indicator's year-over-year change, or return an empty string if it is null.

    Changes in rates are shown in percentage points.
    """
    formatted_change = (
        F.when(
            units == "percent",
            format_number(change, 2, grouped=False, plus=True, suffix="pp"),
        )
        .when(units == "usd", format_number(change, 0, plus=True, prefix="$"))
        .otherwise(format_number(change, 1, plus=True))
    )
    return F.coalesce(F.concat(formatted_change, F.lit(" vs 1y ago")), F.lit(""))


def market_label(code: Column, name: Column) -> Column:
    """Concatenate the code and name with two spaces, or return the code if the name is null."""
    return F.concat_ws("  ", code, name)
