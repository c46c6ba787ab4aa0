"""Episodes: events of one key that belong together because they follow an opening event closely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.operators.sequences import next_events, previous_values
from eventboard.session import checkpointed


def episode_openers(moments: DataFrame, key: str, at: str, length: int) -> DataFrame:
    """The moments at which an episode opens, of (``key``, ``at``) rows with whole-number times; rows may repeat.

    An episode takes everything up to ``length`` after its opening, and the next
    one opens with the first moment after that.  Where an episode ends thus
    depends on all before it, which no window can express.  But a moment that
    comes more than ``length`` after the one before it always opens an episode.
    Only moments that follow another closely are left in doubt.  The one before
    each of these points to the first moment beyond its own reach, and the chain
    of openings is followed by doubling: with every round pointers span twice as
    many episodes, and openings whose chain is shorter than that drop out.  A
    busy key takes as many rounds as its longest unbroken chain has doublings,
    and its rows stay spread over tasks.
    """
    # Both the look back and its summary of each step read one shuffle.
    stepped = moments.select(key, at, F.floor(F.col(at) / length).alias("_step")).repartition(key, "_step")
    timed = previous_values(stepped, [key], [at], [at], F.col("_step")).select(key, at, F.col(f"prev_{at}").alias("before"))
    # A repeated moment comes right after itself; only its first row stays.
    timed = checkpointed(timed.where(F.col("before").isNull() | (F.col("before") < F.col(at))))
    sure = F.col("before").isNull() | (F.col(at) - F.col("before") > length)
    close = timed.where(~sure)
    reach = close.select(key, (F.col("before") + length + 1).alias(at), F.col("before").alias("here"))
    # A moment in doubt is the first beyond a reach if the one before it lies within.
    jumps = checkpointed(next_events(reach, close, [key], at, length).where(F.col("next.before") <= F.col("here") + length)
                         .select(key, F.col("here").alias(at), F.col(f"next.{at}").alias("to")))
    openers = going = timed.where(sure).select(key, at)
    while True:
        found = checkpointed(going.join(jumps, [key, at]).select(key, at, "to"))
        if found.isEmpty():
            return openers
        reached = found.select(key, F.col("to").alias(at))
        openers, going = openers.unionByName(reached), found.select(key, at).unionByName(reached)
        onward = jumps.select(key, F.col(at).alias("to"), F.col("to").alias("beyond"))
        jumps = checkpointed(jumps.join(onward, [key, "to"]).select(key, at, F.col("beyond").alias("to")))


def with_opening(events: DataFrame, key: str, at: str, length: int) -> DataFrame:
    """Add ``opened``: when the episode of each event opened.  Key and time must not be null.

    An opening reaches into two steps of ``length`` at most, and at most two
    openings reach into one, so events meet their own by an equality join.
    """
    step = lambda c: F.floor(c / length)
    openers = (episode_openers(events.select(key, at), key, at, length)
               .select(key, F.col(at).alias("opened"), F.explode(F.array(step(F.col(at)), step(F.col(at)) + 1)).alias("_step")))
    within = (F.col(at) >= F.col("opened")) & (F.col(at) <= F.col("opened") + length)
    return events.withColumn("_step", step(F.col(at))).join(openers, [key, "_step"]).where(within).drop("_step")
