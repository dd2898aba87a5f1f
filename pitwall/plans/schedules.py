"""Schedule pages whose table cells are keyed by a ``data-stat`` attribute.

Two layouts are understood.  Football pages list a winner, a loser and a
location marker (``@`` when the winner played away, blank at home), so
sides are swapped by the marker.  Basketball pages list visitor and home
teams with scores that may be missing for games not yet played.  Rows
become games with the home side as team 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.text import INT_PATTERN
from pitwall.sources.html import table_rows
from pitwall.sources.tables import read_table

DATE_FORMATS = ("yyyy-MM-dd", "MMM d, yyyy", "MMMM d, yyyy")


def _cell(name: str) -> Column:
    """The row's first cell of that name; null if there is none or it is blank."""
    return F.nullif(F.trim(F.get("cells", F.array_position("attrs", name).cast("int") - 1)), F.lit(""))


def _int(c: Column) -> Column:
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_date_text(text: Column, season: Column) -> Column:
    """Full dates in common page formats (a leading weekday is ignored).

    A month and day belong to the season that starts in the given year:
    January and February come after its turn of the year.
    """
    text = F.regexp_replace(text, r"^[A-Za-z]{3,9}, ", "")
    full = [F.try_to_date(text, f) for f in DATE_FORMATS]
    year = season.try_cast("int") + text.rlike("^(January|February) ").cast("int")
    return F.coalesce(*full, F.try_to_date(F.concat_ws(", ", text, year.cast("string")), "MMMM d, yyyy"))


def schedule_games(pages: DataFrame) -> DataFrame:
    """Game rows from stored schedule pages ``(url, fetched_at, html)``.

    Of a page that was fetched more than once, the latest copy counts.  Games
    not yet played have no scores.
    """
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "html")).alias("_p")).select("url", "_p.*")
    rows = table_rows(latest, attribute="data-stat")
    season = F.regexp_extract("url", r"/(\d{4})/", 1)
    winner_away = _cell("game_location").isNotNull()

    def side(basketball: str, if_home: str, if_away: str) -> Column:
        return F.coalesce(_cell(basketball), F.when(winner_away, _cell(if_away)).otherwise(_cell(if_home)))

    # Header rows have no date.
    games = rows.select(
        F.when(_cell("winner").isNotNull(), "football").otherwise("basketball").alias("sport"),
        parse_date_text(F.coalesce(_cell("date_game"), _cell("game_date")), season).alias("game_date"),
        side("home_team_name", "winner", "loser").alias("team1"),
        side("visitor_team_name", "loser", "winner").alias("team2"),
        _int(side("home_pts", "pts_win", "pts_lose")).alias("team1_score"),
        _int(side("visitor_pts", "pts_lose", "pts_win")).alias("team2_score"),
        F.col("url").alias("source_url")).where("game_date IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL")
    return games.withColumn("team1_won", F.when(F.col("team1_score") > F.col("team2_score"), True)
                            .when(F.col("team1_score") < F.col("team2_score"), False))


def extract_schedule_rows(spark: SparkSession, base: str) -> DataFrame:
    """Games listed on the stored schedule pages, home side first."""
    return schedule_games(read_table(spark, base, "schedule_pages"))
