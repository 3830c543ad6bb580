"""Periodic runs in texts: a few words said over and over again.

A *run* is a stretch of words in which each word equals the one ``period`` words
before it, with the least such period, at least four periods and six words long, and
as far as it goes in both directions. Words are separated by ASCII white space.

Words are taken in order. A word that also occurred earlier, ``lag`` words before,
lengthens the match on the diagonal of that lag by one; a diagonal that the next word
does not continue ends, and gives its run at once if it was long enough. To keep
diagonals sparse, a word counts together with the words after it, as a window, so
that only the latest earlier occurrence matters: in a run, a window of between two and
three periods stands last exactly one period earlier. Each width of window therefore
finds the runs of some periods, and only windows that occur twice are widened. Texts
without a repeated window of five words, which are most, end there, and the work on a
text of ``n`` words grows with ``n log n`` even if it is one word throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from dumpling.llm.texts import add_text_columns

LEAST_PERIODS = 4
LEAST_WORDS = 6
_WORD = re.compile("[^\x20\x09-\x0d]+")
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _ended_diagonals(windows: Iterable[tuple[int, object]], width: int, names: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of the stretch that each diagonal covers, when it ends.

    ``windows`` gives the place and content of windows in order. ``names`` receives
    the places of those that occur more than once, each with the first place of its content.
    """
    first: dict[object, int] = {}
    latest: dict[int, int] = {}
    active = matched = previous = 0
    for place, content in windows:
        name = first.setdefault(content, place)
        lag = place - latest.get(name, place)
        latest[name] = place
        if lag:
            names[name] = names[place] = name
        if active and lag == active and place == previous + 1:
            matched += 1
        else:
            if active:
                yield previous + width - matched - active, matched + active, active
            active, matched = lag, width
        previous = place
    if active:
        yield previous + width - matched - active, matched + active, active


def periodic_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs of ``words``, by start and period."""
    width, least = LEAST_WORDS - 1, 1
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return []
    runs, places = [], enumerate(windows)
    while True:
        names: dict[int, int] = {}
        for run in _ended_diagonals(places, width, names):
            _, length, period = run
            if least <= period <= width // 2 and length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append(run)
        least = width // 2 + 1
        if not names or LEAST_PERIODS * least > len(words):
            return sorted(runs, key=lambda run: (run[0], run[2]))
        # Two windows of the last width that overlap tell the content of a wider one.
        wider = (LEAST_PERIODS - 1) * least
        step, width = wider - width, wider
        places = [(i, (names[i], names[i + step])) for i in sorted(names) if i + step in names]


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """``words`` with only the first period of each run."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def _runs_and_rest(texts: list[str | None]) -> tuple[list, list]:
    found, rest = [], []
    for text in texts:
        words = _WORD.findall(text or "")
        runs = periodic_runs(words)
        found.append(runs)
        rest.append(" ".join(without_repeats(words, runs) if runs else words))
    return found, rest


def find_runs(docs: DataFrame, keep: list[str], text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """The columns ``keep`` of ``docs``, the runs of each text, and the text without their repeats.

    ``runs`` lists ``start`` (number of words before the run), ``length`` and ``period`` by
    start and period; runs may overlap. ``collapsed`` has the words that no run contains
    after its first period, joined by single spaces. A null, empty or blank text has no
    runs and an empty ``collapsed``. Each row is handled by itself, so repeated rows give
    repeated results. The new columns need names that ``keep`` does not have.
    """
    fields = [StructField(runs_col, RUNS), StructField(collapsed_col, StringType())]
    return add_text_columns(docs, fields, _runs_and_rest, keep, text_col)
