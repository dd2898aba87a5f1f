"""Small builders for test tables: landed race rows and box scores."""

from __future__ import annotations

import datetime as dt

from pitwall.sources.schemas import RACE_ENTRIES, TEAM_GAMES


def race_rows(spark, rows):
    """Landed race rows from dicts; unspecified text columns are filled in."""
    defaults = {"series": "cup", "Season": "2020", "Race": "1", "Track": "Alpha Speedway", "Name": "Alpha 400",
                "Finish": "1", "Start": "1", "Car": "7", "Driver": "Ann Driver", "Make": "Arden", "Team": "Red Racing",
                "Laps": "200", "Led": "0", "Status": "running", "Win": None, "S1": None, "S2": None, "Pts": "40",
                "loaded_at": dt.datetime(2020, 1, 1)}
    data = []
    for r in rows:
        d = dict(defaults, **r)
        data.append(tuple(d[f.name] for f in RACE_ENTRIES.fields))
    return spark.createDataFrame(data, RACE_ENTRIES)


def box_rows(spark, rows):
    defaults = {"gameId": 1, "gameDateTimeEst": "2020-01-01 19:00:00", "league": "L", "teamName": "Team A",
                "opponentTeamName": "Team B", "home": True, "win": 1, "teamScore": 100, "opponentScore": 90,
                "assists": 20, "reboundsTotal": 40, "turnovers": 10, "fieldGoalsPercentage": 0.5,
                "threePointersPercentage": 0.3}
    data = []
    for r in rows:
        d = dict(defaults, **r)
        data.append(tuple(d[f.name] for f in TEAM_GAMES.fields))
    return spark.createDataFrame(data, TEAM_GAMES)
