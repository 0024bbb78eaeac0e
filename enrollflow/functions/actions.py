"""Mapping of raw action spellings onto the three funnel actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollflow.functions.text import col_, strip_ws

SEARCH, VIEW, ENROLL = "search", "view", "enroll"
FUNNEL_ACTIONS = (SEARCH, VIEW, ENROLL)

# Raw spellings (after stripping and lower-casing) accepted for each funnel action.
VIEW_SPELLINGS = ("view", "course_view", "click", "page_view")
ENROLL_SPELLINGS = ("enroll", "enrollment", "signup", "sign_up", "purchase")
SEARCH_SPELLINGS = ("search", "query")


def normalize_action(raw: Column | str) -> Column:
    """'search', 'view', 'enroll', or null for anything outside the funnel."""
    spellings = {VIEW: VIEW_SPELLINGS, ENROLL: ENROLL_SPELLINGS, SEARCH: SEARCH_SPELLINGS}
    known = F.create_map(*[F.lit(x) for action, texts in spellings.items() for text in texts for x in (text, action)])
    # A lookup takes the text once, where a condition for each action would strip it again each time.
    return F.try_element_at(known, F.lower(strip_ws(col_(raw))))


WEIGHT = "_n"


def count_action(action: str, col: str = "action", weight: str | None = None, only: Column | None = None) -> Column:
    """Number of rows of one action inside an aggregate.

    With ``weight``, rows are pre-counted and their weights are summed instead; ``only``
    adds a further condition a row must meet to count.
    """
    hit = F.col(col) == F.lit(action)
    if only is not None:
        hit = hit & only
    if weight is None:
        return F.count_if(hit)
    return F.coalesce(F.sum(F.when(hit, F.col(weight))), F.lit(0).cast("long"))


def weight_of(events) -> str | None:
    """The weight column of a pre-counted event frame, or None for raw events."""
    return WEIGHT if WEIGHT in events.columns else None
