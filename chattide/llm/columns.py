"""Column expressions that process arrays and spans within a single row in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of non-negative integers under `combine`, with a leading 0.

    Each pass doubles the lookback offset. Appending to an accumulator array would instead copy it
    once per element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - offset)))
        )

    def scan(padded: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(padded)).cast("int")), padded, scan_step
        )

    return let(F.concat(F.array(F.lit(0)), values).cast("array<int>"), scan)


def code_points(text: Column | str) -> Column:
    """Encode text as fixed-width UTF-32, which unlike UTF-8 can be sliced without a scan."""
    return F.encode(text, "UTF-32")


def between(encoded_text: Column, start: Column, stop: Column) -> Column:
    """Return the zero-based substring [`start`, `stop`) of text encoded by `code_points`."""
    start = F.greatest(start, F.lit(0))
    encoded_slice = F.substring(encoded_text, 4 * start + 1, 4 * (stop - start))
    # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), encoded_slice), "UTF-32")
