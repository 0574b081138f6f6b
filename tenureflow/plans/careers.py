"""Courts in the order of careers, and departures that open one seat after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenureflow import schemas
from tenureflow.operators.chains import chain_places


def court_paths(appointments: DataFrame, one_in: int = 1000) -> DataFrame:
    """The sequences of courts that at least one in ``one_in`` careers contains.

    A career is a person's courts in order of start date; appointments without a start
    or a court are left out. Other courts may lie between those of a path. Frequent
    paths are grown court by court (PrefixSpan), so rare ones are never listed.
    """
    known = appointments.where("start_date is not null and court_name is not null")
    steps = F.sort_array(F.collect_list(F.struct("start_date", "id", "court_name")))
    careers = known.groupBy("nid").agg(steps.alias("steps")).select(F.transform("steps", lambda s: F.array(s["court_name"])).alias("sequence")).checkpoint()
    total = careers.count()
    if total == 0:
        return careers.select(F.flatten("sequence").alias("path"), F.lit(0).cast("bigint").alias("n_people"))
    least = -(-total // one_in)
    # Half a career less than the least number, so that rounding can't raise it.
    span = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=schemas.APPOINTMENT_SLOTS, sequenceCol="sequence")
    return span.findFrequentSequentialPatterns(careers).select(F.flatten("sequence").alias("path"), F.col("freq").alias("n_people"))


def vacancy_chains(appointments: DataFrame) -> DataFrame:
    """Appointments that follow one another because each opened a seat for the next.

    Someone who takes a new post leaves the old one; whoever is next in the old seat follows.
    One row per appointment in a chain of two or more: id, chain_id (the first one's
    id), position, length and seat_id.
    """
    order = F.struct("start_date", "id")
    known = appointments.where("start_date is not null").select("id", "nid", "seat_id", order.alias("at"))
    person, seat = Window.partitionBy("nid").orderBy("at"), Window.partitionBy("seat_id").orderBy("at")
    left = known.withColumn("promoted", F.lead(F.struct("id", "at")).over(person)).where("seat_id is not null")
    next_holder = left.withColumn("next", F.lead(F.struct("id", "at")).over(seat))
    links = next_holder.where("promoted is not null and next.at > promoted.at").select(
        F.col("next.id").alias("id"), F.col("promoted.id").alias("before")).checkpoint()
    return chain_places(links).join(known.select("id", "seat_id"), "id").select("id", "chain_id", "position", "length", "seat_id")
