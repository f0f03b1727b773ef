"""Linking registrations of one person across races.

Registrations are linked when they share a UCI id, a licence or an e-mail
address (without outer white space, lower-cased); persons are the connected
components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.operators.components import connected_components


def identity_keys(riders: DataFrame) -> DataFrame:
    """Distinct (rider_id, key) pairs; the key names the kind of identifier and its value."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    keys = F.array(
        F.when(F.col("uci_id").isNotNull(), F.concat(F.lit("u:"), F.col("uci_id"))),
        F.when(F.col("licence").isNotNull(), F.concat(F.lit("l:"), F.col("licence"))),
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), email)),
    )
    return (
        riders.select("rider_id", F.explode(keys).alias("key"))
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def connected_persons(riders: DataFrame) -> DataFrame:
    """One row per rider_id with person_id, the smallest rider_id of its component.

    Every registration is linked to the smallest one that shares an identifier
    with it, which joins all that share it without forming their pairs.
    """
    keys = identity_keys(riders)
    smallest = keys.groupBy("key").agg(F.min("rider_id").alias("smallest"))
    persons = connected_components(keys.join(smallest, "key"), "rider_id", "smallest")
    persons = persons.select(F.col("node").alias("rider_id"), F.col("component").alias("person_id"))
    everyone = riders.select("rider_id").distinct()
    return everyone.join(persons, "rider_id", "left").select("rider_id", F.coalesce("person_id", "rider_id").alias("person_id"))
