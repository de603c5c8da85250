"""Array expressions that the built-in functions lack."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, also where `body` uses it within array functions."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


Combine = Callable[[Column, Column], Column]


def _running(values: Column, combine: Combine) -> Column:
    start = F.array().cast("array<long>")
    return F.aggregate(values, start, lambda done, v: F.array_append(
        done, combine(v, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))))


def running_totals(values: Column, combine: Combine = operator.add) -> Column:
    """The sum of the first, the first two, ... of an array of longs, or what else `combine` makes of them and 0.

    Appending copies an array, so the totals are made in blocks and moved by the totals of the blocks
    before; that keeps arrays of a million entries fast.
    """
    def in_blocks(v: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int")),
                           lambda b: _running(F.slice(v, b * BLOCK + 1, BLOCK), combine))

    def joined(blocks: Column) -> Column:
        lasts = _running(F.transform(blocks, lambda b: F.element_at(b, -1)), combine)
        return let(lasts, lambda ends: F.flatten(F.transform(
            blocks, lambda b, i: let(F.when(i > 0, F.get(ends, i - 1)).otherwise(0),
                                     lambda before: F.transform(b, lambda total: combine(total, before))))))

    return let(values, lambda v: F.when(F.size(v) > 0, let(in_blocks(v), joined)).otherwise(
        F.array().cast("array<long>")))


class Pieces:
    """Parts of a text by their place, each read without the text before it.

    Characters of a string have no fixed size, so `substring` reads all that come before. Here the text is
    cut once into blocks, and a part is taken from the blocks that it lies in.
    """

    def __init__(self, blocks: Column):
        self.blocks = blocks

    @staticmethod
    def cut(text: Column) -> Column:
        """The blocks of a text."""
        return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def between(self, start: Column, end: Column) -> Column:
        """The characters from `start` to before `end`, counted from 0."""
        first = F.floor(start / BLOCK).cast("int")
        near = F.slice(self.blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), (start % BLOCK + 1).cast("int"), (end - start).cast("int"))
