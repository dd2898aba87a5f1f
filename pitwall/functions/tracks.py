"""Track labels: type classification from names, and track names from URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import letter_title

# Case-insensitive substrings that mark each kind of track.
ROAD_COURSE_WORDS = ("Road", "Glen", "Sonoma", "Circuit", "Roval", "Chicago Street")
SUPERSPEEDWAY_WORDS = ("Daytona", "Talladega", "Atlanta")
SHORT_TRACK_WORDS = ("Bristol", "Martinsville", "Richmond", "Iowa", "North Wilkesboro")
DIRT_WORDS = ("Dirt",)

# URL keyword to canonical track name, tested in this order on the lower-cased
# URL.  "roval" names the road course at Charlotte, so it is tested before
# the plainer "charlotte".
TRACK_KEYWORDS = (
    ("roval", "Charlotte Motor Speedway Road Course"),
    ("atlanta", "Atlanta Motor Speedway"),
    ("bristol", "Bristol Motor Speedway"),
    ("charlotte", "Charlotte Motor Speedway"),
    ("chicago", "Chicago Street Course"),
    ("cota", "Circuit of the Americas"),
    ("darlington", "Darlington Raceway"),
    ("daytona", "Daytona International Speedway"),
    ("dover", "Dover Motor Speedway"),
    ("gateway", "Gateway Motorsports Park"),
    ("homestead", "Homestead-Miami Speedway"),
    ("indianapolis", "Indianapolis Motor Speedway"),
    ("iowa", "Iowa Speedway"),
    ("kansas", "Kansas Speedway"),
    ("las vegas", "Las Vegas Motor Speedway"),
    ("martinsville", "Martinsville Speedway"),
    ("michigan", "Michigan International Speedway"),
    ("nashville", "Nashville Superspeedway"),
    ("new hampshire", "New Hampshire Motor Speedway"),
    ("phoenix", "Phoenix Raceway"),
    ("pocono", "Pocono Raceway"),
    ("richmond", "Richmond Raceway"),
    ("sonoma", "Sonoma Raceway"),
    ("talladega", "Talladega Superspeedway"),
    ("texas", "Texas Motor Speedway"),
    ("watkins glen", "Watkins Glen International"),
    ("echopark", "Atlanta Motor Speedway"),
)


def contains_any(c: Column, words: Sequence[str]) -> Column:
    """True when the lower-cased column holds any of the words, literally."""
    low = F.lower(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(low, F.lit(w.lower()))
    return F.coalesce(cond, F.lit(False))


def track_flags(track: Column, road=ROAD_COURSE_WORDS, superspeedway=SUPERSPEEDWAY_WORDS,
                short=SHORT_TRACK_WORDS, dirt=DIRT_WORDS) -> dict[str, Column]:
    """track_type (Dirt > Short Track > Superspeedway > Road Course > Speedway) and
    three independent 0/1 flags."""
    is_road = contains_any(track, road)
    is_super = contains_any(track, superspeedway)
    is_short = contains_any(track, short)
    is_dirt = contains_any(track, dirt)
    track_type = (
        F.when(is_dirt, "Dirt")
        .when(is_short, "Short Track")
        .when(is_super, "Superspeedway")
        .when(is_road, "Road Course")
        .otherwise("Speedway")
    )
    return {
        "track_type": track_type,
        "is_road_course": is_road.cast("int"),
        "is_superspeedway": is_super.cast("int"),
        "is_short_track": is_short.cast("int"),
    }


def date_from_url(url: Column) -> Column:
    """The ``/yyyy/mm/dd/`` date in a URL, else null."""
    found = F.regexp_extract(url, r"/(\d{4}/\d{2}/\d{2})/", 1)
    return F.when(found != "", F.try_to_date(found, "yyyy/MM/dd"))


def track_from_url(url: Column, keywords=TRACK_KEYWORDS) -> Column:
    """First keyword found in the lower-cased URL; else the title-cased path
    segment after the date; else ``Unknown``."""
    low = F.lower(url)
    slug = F.regexp_extract(url, r"/\d{4}/\d{2}/\d{2}/([\w-]+)", 1)
    fallback = F.when(slug != "", letter_title(F.regexp_replace(slug, "-", " "))).otherwise("Unknown")
    expr = None
    for key, name in keywords:
        cond = F.contains(low, F.lit(key))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    result = fallback if expr is None else expr.otherwise(fallback)
    return F.when(url.isNull(), "Unknown").otherwise(result)
