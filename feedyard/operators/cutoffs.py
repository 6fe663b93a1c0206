"""Counting, for each of very many cutoffs, the rows that lie before them.

A question asks how many points of its series have a time before one cutoff and a date before
another. Comparing each question with each point would cost their product. Instead both cutoffs are
numbered in order, and points are summed up by the first cutoffs that cover them. Numbers are cut
into blocks of 1, 2, 4, 8 and so on; each sum enters one block of every size, and a question reads
one block for each bit of its number. Within a block, a running sum over dates gives the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.operators.ranking import rank_within_groups
from feedyard.runtime import bounded_broadcast, kept_table


class Cutoffs:
    """The distinct times of one column, numbered from 1."""

    def __init__(self, times: DataFrame):
        cutoff = F.col(times.columns[0]).alias("cutoff")
        ranked = rank_within_groups(times.select(cutoff).filter(cutoff.isNotNull()).distinct(), [], ["cutoff"], "number")
        before = ranked.select((F.col("number") + 1).alias("number"), F.col("cutoff").alias("since"))
        steps = ranked.join(before, "number", "left")
        days = F.sequence(F.to_date(F.coalesce("since", "cutoff")), F.to_date("cutoff"))
        self.steps = kept_table(steps.withColumn("day", F.explode(days)), "cutoffs")
        self.first_day, self.count = self.steps.agg(F.min("day"), F.coalesce(F.max("number"), F.lit(0))).first()

    def number_of(self, rows: DataFrame, time: str, name: str) -> DataFrame:
        """Add the number of the first cutoff after ``time``. Rows after the last one go. A null time has number 0.

        Rows meet only the cutoffs of their day.
        """
        steps = self.steps.select("number", "since", "cutoff", "day")
        day = F.greatest(F.to_date(time), F.lit(self.first_day))
        covers = (F.col("day") == F.col("_day")) & (F.col(time) < F.col("cutoff")) & (F.col("since").isNull() | (F.col(time) >= F.col("since")))
        numbered = rows.withColumn("_day", day).join(bounded_broadcast(steps), covers, "left")
        number = F.when(F.col(time).isNull(), 0).otherwise(F.col("number"))
        return numbered.withColumn(name, number).filter(F.col(name).isNotNull()).select(*rows.columns, name)

    def number_at(self, rows: DataFrame, cutoff: str, name: str) -> DataFrame:
        """Add the number of a column's own cutoff."""
        numbers = self.steps.select(F.col("cutoff").alias(cutoff), F.col("number").alias(name)).distinct()
        return rows.join(numbers, cutoff)


def _blocks(size: Column, number: Column) -> Column:
    return F.struct(size.alias("size"), number.alias("block"))


def counts_before(points: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer ``questions`` (``series``, ``time_cutoff``, ``date_cutoff`` and columns of your own) with ``total``.

    ``total`` adds up ``change`` over the ``points`` of the series with ``time`` before the time cutoff,
    and ``date`` null or before the date cutoff.
    """
    times, dates = Cutoffs(questions.select("time_cutoff")), Cutoffs(questions.select("date_cutoff"))
    sums = dates.number_of(times.number_of(points, "time", "t"), "date", "d").groupBy("series", "t", "d").agg(F.sum("change").alias("change"))
    asked = dates.number_at(times.number_at(questions, "time_cutoff", "t"), "date_cutoff", "d")

    sizes = F.sequence(F.lit(0), F.lit(max(times.count.bit_length() - 1, 0)))
    entered = F.transform(sizes, lambda s: _blocks(s, F.call_function("shiftright", F.col("t") - 1, s)))
    read = F.transform(F.filter(sizes, lambda s: F.call_function("shiftright", F.col("t"), s) % 2 == 1), lambda s: _blocks(s, F.call_function("shiftright", F.col("t"), s) - 1))
    place = ["series", "size", "block", "d"]
    entries = sums.select("series", "d", "change", F.inline(entered)).groupBy(*place).agg(F.sum("change").alias("change"))
    entries = entries.withColumn("question", F.lit(None).cast(asked.select(F.struct(*questions.columns)).schema[0].dataType))
    asked = asked.select("series", "d", F.struct(*questions.columns).alias("question"), F.inline(read)).withColumn("change", F.lit(0).cast("long"))
    up_to_date = Window.partitionBy("series", "size", "block").orderBy("d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = entries.unionByName(asked).withColumn("total", F.sum("change").over(up_to_date)).filter("question is not null")
    return answers.groupBy("question").agg(F.sum("total").alias("total")).select("question.*", "total")
