"""Questions that analysts ask about fraud that has happened."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import epoch_micros
from riskloom.schema import LABEL

TS = "trans_date_trans_time"
# How long a case stays open after the alert that opened it.
CASE_MICROS = 24 * 3600 * 1_000_000


def common_purchase_points(history: DataFrame) -> DataFrame:
    """Merchants where unusually many cards had shopped before their first fraud.

    ``lift`` compares a merchant's share of such cards with the average share; where
    card data was stolen it is far above 1.  Cards are first reduced to one row per
    merchant, so a card with very many purchases weighs no more than others.
    """
    frauds = history.where(F.col(LABEL) == 1).groupBy("cc_num").agg(F.min(TS).alias("first_fraud"))
    shopped = (history.where((F.col(LABEL) == 0) & F.col("merchant").isNotNull())
               .groupBy("merchant", "cc_num").agg(F.min(TS).alias("first_purchase")))
    exposed = F.count_if(F.col("first_purchase") < F.col("first_fraud"))
    merchants = (shopped.join(frauds, "cc_num", "left").groupBy("merchant")
                 .agg(F.count(F.lit(1)).alias("cards"), exposed.alias("exposed_cards")))
    total, cards = merchants.agg(F.sum("exposed_cards"), F.sum("cards")).first()
    share = F.col("exposed_cards") / F.col("cards")
    average = total / cards if total else None
    return merchants.select("merchant", "cards", "exposed_cards", share.alias("exposed_share"),
                            (share / F.lit(average).cast("double")).alias("lift"))


def _within_cases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to moments of cards, sorted by card and time, when their case opened; drop those outside cases.

    Only the card at hand and its open case are kept, so memory doesn't grow with a card.
    """
    card, opened = None, None
    for moments in batches:
        found = np.full(len(moments), -1, dtype=np.int64)
        inside = np.zeros(len(moments), dtype=bool)
        for i, (cc_num, at, alerts) in enumerate(zip(moments["cc_num"], moments["at"], moments["alerts"])):
            if cc_num != card:
                card, opened = cc_num, None
            if alerts and (opened is None or at > opened + CASE_MICROS):
                opened = at
            if opened is not None and at <= opened + CASE_MICROS:
                found[i], inside[i] = opened, True
        yield moments.assign(case=found)[inside]


def alert_cases(stored: DataFrame) -> DataFrame:
    """One row per card and case: a card's earliest alert and all that follows within 24 hours.

    ``stored`` holds each scored transaction once.  The first alert after those 24 hours
    opens the card's next case.  ``unflagged`` counts the card's other transactions in the
    same hours, where the model may have missed something.  NaN amounts and probabilities
    are skipped; rows without card or event time are in no case.

    Where a case opens depends on the one before it, so a card is walked through in order.
    Its rows are first summed per second, which bounds what the busiest card sends to a task.
    """
    def number(c: str) -> F.Column:
        return F.when((F.col("fraud_prediction") == 1) & ~F.isnan(c), F.col(c))

    alert = F.col("fraud_prediction") == 1
    moments = (stored.where(F.col("cc_num").isNotNull() & F.col(TS).isNotNull())
               .groupBy("cc_num", TS).agg(
                   F.count_if(alert).alias("alerts"), F.sum(number("amt")).alias("alert_amount"),
                   F.max(number("fraud_probability")).alias("top_probability"),
                   F.count_if(~F.coalesce(alert, F.lit(False))).alias("unflagged"))
               .withColumn("at", epoch_micros(TS)))
    walked = (moments.repartition("cc_num").sortWithinPartitions("cc_num", "at")
              .mapInPandas(_within_cases, moments.schema.add("case", "long")))
    return (walked.groupBy("cc_num", "case").agg(
        F.min(TS).alias("opened"), F.sum("alerts").alias("alerts"), F.sum("alert_amount").alias("alert_amount"),
        F.max("top_probability").alias("top_probability"), F.sum("unflagged").alias("unflagged")).drop("case"))
