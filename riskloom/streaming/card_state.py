"""Card history kept across micro-batches, so that the scorer sees what training sees.

Each message passes once and carries its card's history as known at that moment: the
number of messages before it and the mean amount of the last ten.  The state of a card
is its total, its last ten messages, and how many messages each minute had.  As a call to
the state takes longer than the work on a message, all that most cards need is one entry.
Only busy cards move the minutes of older messages to counters by minute and by day.  These
are read and written one by one, so a message costs the same however busy its card is; a
late one also looks at the minutes and days after it.  A card without messages for long
gives up its minutes and counters but never its total.

No message is dropped, however late.  Those that came before a late one keep the history
that was known then; :func:`settled_history` gives all stored messages their final one.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator
from contextlib import AbstractContextManager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState

from riskloom.functions import epoch_micros
from riskloom.operators.card_history import card_history
from riskloom.session import settings

# The state function runs in executor Python workers; shipping this module by
# value means executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAME = 10  # messages that the rolling mean covers
RECENT = 200  # messages whose minutes stay in a card's main entry
IDLE_MS = 61 * 86_400_000
MINUTE, DAY = 60_000_000, 86_400_000_000
ORDER = ["event_micros", "idx", "partition", "offset"]
OUTPUT_SCHEMA = ("topic string, partition int, offset long, idx long, user_id string, event_micros long, amt double, "
                 "known_count long, known_mean double")
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Timers go off with the next data.  Otherwise a stream that is to end at the last message never would.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class Counters:
    """Message counts by number, each read from the state once and written once per micro-batch."""

    def __init__(self, state: MapState):
        self.state, self.counts, self.changed = state, {}, set()

    def __getitem__(self, number: int) -> int:
        if number not in self.counts:
            found = self.state.getValue((number,))
            self.counts[number] = found[0] if found else 0
        return self.counts[number]

    def add(self, number: int) -> None:
        self.counts[number] = self[number] + 1
        self.changed.add(number)

    def store(self) -> None:
        for number in self.changed:
            self.state.updateValue((number,), (self.counts[number],))


def _later(minutes: Counters, days: Counters, time: int, newest: int) -> int:
    """Messages in minutes after that of ``time``, up to the newest message."""
    if time >= newest:
        return 0
    day = time // DAY
    end = min(newest // MINUTE, (day + 1) * DAY // MINUTE - 1)
    return (sum(minutes[n] for n in range(time // MINUTE + 1, end + 1))
            + sum(days[n] for n in range(day + 1, newest // DAY + 1)))


class CardState(StatefulProcessor):
    """The state of one card, and what it tells about each new message."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Its total, when it counts as idle, whether it has counters, the minutes of messages that these
        # don't count yet, and its last messages by column.
        self.card = handle.getValueState("card", "total long, timer long, counted boolean, recent array<long>, "
                                                 "times array<long>, idxs array<long>, partitions array<long>, "
                                                 "offsets array<long>, amounts array<double>")
        # Messages by the number of their minute, and by that of their day.
        self.minutes = handle.getMapState("minutes", "number long", "messages long")
        self.days = handle.getMapState("days", "number long", "messages long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        total, timer, counted, recent, *columns = self.card.get() or (0, None, False, [])
        recent, last = list(recent), list(zip(*columns))
        minutes, days = Counters(self.minutes), Counters(self.days)
        for row in sorted(rows, key=lambda r: tuple(r[c] for c in ORDER)):
            own = (*[row[c] for c in ORDER], row["amt"])
            time = own[0]
            place = bisect_left(last, own[:4], key=lambda m: m[:4])
            later = len(last) - place
            if later:
                after = sum(minute > time // MINUTE for minute in recent)
                later = max(later, after + (_later(minutes, days, time, last[-1][0]) if counted else 0))
            known = [m[4] for m in (*last[max(0, place + 1 - FRAME): place], own) if m[4] is not None]
            yield Row(topic=row["topic"], partition=row["partition"], offset=row["offset"], idx=row["idx"], user_id=key[0],
                      event_micros=time, amt=row["amt"], known_count=total - later,
                      known_mean=sum(known) / len(known) if known else None)
            insort(last, own, key=lambda m: m[:4])
            last = last[-FRAME:]
            total += 1
            recent.append(time // MINUTE)
            if len(recent) > RECENT:
                for minute in recent:
                    minutes.add(minute)
                    days.add(minute * MINUTE // DAY)
                counted, recent = True, []
        minutes.store()
        days.store()
        idle = timerValues.getCurrentProcessingTimeInMs() + IDLE_MS
        if timer is None or idle > timer + DAY // 1000:  # a timer may be up to a day early
            if timer is not None:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(idle)
            timer = idle
        self.card.update((total, timer, counted, recent, *map(list, zip(*last))))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        """Nothing came for long: only messages that are later still would need the counters."""
        self.minutes.clear()
        self.days.clear()
        total, _, _, _, *columns = self.card.get()
        self.card.update((total, None, False, [], *columns))
        return iter(())

    def close(self) -> None:
        pass


def keyed_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started within keep their state in a store on disk that can read single entries."""
    return settings(spark, _STATE_CONF)


def continuous_card_history(good: DataFrame) -> DataFrame:
    """Each good message of a stream once, with its card's history as known by then (append mode).

    Start the stream within :func:`keyed_state`.
    """
    rows = good.select("topic", "partition", "offset", "idx", F.col("cc_num").alias("user_id"),
                       F.when(~F.isnan("amt"), F.col("amt")).alias("amt"),
                       epoch_micros("trans_date_trans_time").alias("event_micros"))
    return rows.groupBy("user_id").transformWithState(CardState(), OUTPUT_SCHEMA, "append", "processingTime")


def settled_history(rows: DataFrame, **options) -> DataFrame:
    """The final history of all messages that :func:`continuous_card_history` has given."""
    timed = rows.withColumn("event_time", F.timestamp_micros("event_micros").cast("timestamp_ntz"))
    return (card_history(timed, [], "user_id", ("event_time", *ORDER[1:]), frame=FRAME, **options)
            .select("topic", "partition", "offset", "idx", "user_id", "tx_count_user", "amt_mean_user"))
