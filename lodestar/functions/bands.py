"""Right-closed bands between breaks, as R's ``cut`` draws them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_breaks(breaks: list[float]) -> list[float]:
    """Sorted breaks with repeats merged."""
    out: list[float] = []
    for b in sorted(breaks):
        if not out or b != out[-1]:
            out.append(b)
    return out


def right_closed_band(col: Column | str, breaks: list[float], include_lowest: bool = False) -> Column:
    """Band number 1..k for (b[i-1], b[i]]; NULL outside the breaks.

    With ``include_lowest`` the first band also holds b[0].
    """
    c = F.col(col) if isinstance(col, str) else col
    b = merge_breaks(breaks)
    if len(b) < 2:
        return F.lit(None).cast("int")
    uppers = F.array(*[F.lit(float(x)) for x in b[1:]])
    band = (F.size(F.filter(uppers, lambda u: u < c)) + 1).cast("int")
    low_ok = (c >= F.lit(float(b[0]))) if include_lowest else (c > F.lit(float(b[0])))
    return F.when(c.isNotNull() & ~F.isnan(c) & low_ok & (c <= F.lit(float(b[-1]))), band)
