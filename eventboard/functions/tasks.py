"""Python that runs inside Spark tasks: type-name folding and the search for journeys.

This module is pickled by value, so executors need no installed copy of the
package to run these functions.  They use only numpy and pandas.
"""

from __future__ import annotations

import sys
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_names(names: pd.Series) -> pd.Series:
    """Strip surrounding white space and apply full Unicode case folding (nulls stay null)."""
    return names.str.strip().str.casefold()


#: Stands for a place that can't be reached within a stretch.
NEVER = np.iinfo(np.int32).max


def moves_of_a_stretch(seen: pd.DataFrame) -> pd.DataFrame:
    """From each place at the start of a stretch of time, the first moment at every other place reached within it.

    Returns one row: the ``places``, and by starting place and end the milliseconds ``after`` the start, row by row.
    """
    seen = seen.sort_values("after")
    names, codes = np.unique(np.concatenate([seen["train"], seen["station"]]).astype(str), return_inverse=True)
    trains, stations = codes[:len(seen)].tolist(), codes[len(seen):].tolist()
    here = np.eye(len(names), dtype=bool)  # here[place]: the starting places from which a rider can be there by now
    after = np.full((len(names), len(names)), NEVER, np.int32)

    def move(origin: int, target: int, at: int) -> None:
        new = here[origin] > here[target]
        if new.any():
            here[target] |= new
            after[new, target] = at

    for at, sighted in groupby(zip(seen["after"].tolist(), trains, stations), key=lambda row: row[0]):
        sighted = list(sighted)
        for _, train, station in sighted:
            move(train, station, at)
        # Riders board after all have left: a train is left at a later moment than it was boarded.
        for _, train, station in sighted:
            move(station, train, at)
    return pd.DataFrame({"begin": seen["begin"].iloc[:1].to_numpy(), "places": [names.tolist()], "after": [after.ravel()]})


def arrivals_of_a_departure(moves: pd.DataFrame) -> pd.DataFrame:
    """Follow the stretches after one departure from every station at once."""
    moves = moves.sort_values("begin")
    names = np.unique(np.concatenate(moves["places"].tolist()).astype(str))
    stations = np.flatnonzero(np.char.find(names, "/") < 0)
    never = np.iinfo(np.int64).max
    by = np.full((len(stations), len(names)), never)
    by[np.arange(len(stations)), stations] = moves["departure"].iloc[0]
    for begin, places, after in zip(moves["begin"], moves["places"], moves["after"]):
        places = np.searchsorted(names, np.asarray(places, str))
        after = np.asarray(after).reshape(len(places), -1)
        here = by[:, places] < never
        # Who has been everywhere can't be anywhere earlier.
        for origin in np.flatnonzero(here.any(1) & ~here.all(1)):
            first = after[here[origin]].min(0)
            new = ~here[origin] & (first < NEVER)
            by[origin, places[new]] = begin + first[new].astype(np.int64)
    origin, target = np.nonzero(by[:, stations] < never)
    ids = names[stations].astype(np.int64)
    out = pd.DataFrame({"departure": moves["departure"].iloc[0], "from_station_id": ids[origin], "to_station_id": ids[target],
                        "arrival": by[origin, stations[target]]})
    return out[origin != target]
