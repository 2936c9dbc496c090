"""Request classes derived from the requested file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels as the enriched topic spells them: playlist fetch, first media
# segment, later media segment, and everything else.
REQUEST_CLASSES = ("INDEX", "FIRST_SEG", "VIDEO_SEG", "FALSE")
SEGMENT_CLASSES = ("FIRST_SEG", "VIDEO_SEG")
PLAYBACK_CLASSES = ("INDEX", "FIRST_SEG", "VIDEO_SEG")

# Case-sensitive substrings of the segment name, tested in this order; the first
# that matches decides the class.
CLASS_RULES = (
    ("seg-1-v1-a1.ts", "FIRST_SEG"),
    ("v1-a1.ts", "VIDEO_SEG"),
    ("index-v1-a1.m3u8", "INDEX"),
)
OTHER_CLASS = "FALSE"


def request_class(segment: Column | str = "movie_segment") -> Column:
    """Class of a request from its segment name; a missing name is ``FALSE``.

    Other renditions (``v2-a1``), upper-case names and other files fall through to
    ``FALSE``; ``seg-11-v1-a1.ts`` is a later segment, not the first.
    """
    seg = F.col(segment) if isinstance(segment, str) else segment
    rules = iter(CLASS_RULES)
    needle, label = next(rules)
    expr = F.when(seg.contains(needle), F.lit(label))
    for needle, label in rules:
        expr = expr.when(seg.contains(needle), F.lit(label))
    return expr.otherwise(F.lit(OTHER_CLASS))
