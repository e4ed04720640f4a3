"""What may still come: managers' chances in their leagues, and players' points in the next gameweek.

A manager's remaining gameweeks are taken as independent draws from their own
gameweek points. The distribution of their sum is the distribution of one draw
convolved with itself, and a manager's chance of finishing first is the sum,
over every total, of the chance of reaching it times the rivals' chances of
not exceeding it. Nothing is simulated.

Leagues are worked through in blocks of managers. Only a league of several
blocks needs its blocks to exchange anything: the logarithms of their
managers' cumulative chances, summed over the league for each total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.functions import SEASON_GAMEWEEKS
from gaffer.session import saved

BLOCK_MANAGERS = 500
#: Totals that a league's chances are worked out for; a wider range is covered in equal steps.
MOST_TOTALS = 1 << 16
_LEAST = 1e-300
#: Weeks that the mean of all players counts for in a player's forecast while nobody has played twice.
FIRST_WEEKS = 5


def _chances(row, lo: int, step: int, totals: int) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each total of the grid, and of that total or less, for one manager."""
    points = np.asarray(row.points, np.int64)
    weights = np.asarray(row.weights, float)
    least = int(points.min())
    draw = np.bincount((points - least) // step, weights / weights.sum())
    size = row.remaining * (len(draw) - 1) + 1
    padded = 2 << size.bit_length()
    chance = np.maximum(np.fft.irfft(np.fft.rfft(draw, padded) ** row.remaining, padded)[:size], 0)
    first = (row.current_points + row.remaining * least - lo) // step
    up_to = np.concatenate(([0.0], np.minimum(np.cumsum(chance), 1), [1.0]))
    places = np.arange(totals) - first
    inside = np.clip(places, 0, size - 1)
    return np.where(inside == places, chance[inside], 0), up_to[np.clip(places + 1, 0, size + 1)]


def _grid(block: pd.DataFrame) -> tuple[int, int, int]:
    lo, hi = int(block.lo.iloc[0]), int(block.hi.iloc[0])
    step = -(-(hi - lo + 1) // MOST_TOTALS)
    return lo, step, (hi - lo) // step + 1


def _block_logs(block: pd.DataFrame) -> pd.DataFrame:
    """Sum over a block's managers of the logarithm of their cumulative chance, for each total."""
    grid = _grid(block)
    logs = sum(np.log(np.maximum(_chances(row, *grid)[1], _LEAST)) for row in block.itertuples())
    return pd.DataFrame({"league_id": block.league_id.iloc[0], "place": np.arange(len(logs)), "log_chance": logs})


def _block_odds(block: pd.DataFrame, league: pd.DataFrame) -> pd.DataFrame:
    """Each manager's chance that no rival has more; ``league`` holds the sums of a league of several blocks."""
    grid = _grid(block)
    chances = [_chances(row, *grid) for row in block.itertuples()]
    logs = [np.log(np.maximum(up_to, _LEAST)) for _, up_to in chances]
    whole = np.asarray(league.logs.iloc[0]) if len(league) else sum(logs)
    odds = [float(np.sum(chance * np.exp(np.minimum(whole - own, 0)))) for (chance, _), own in zip(chances, logs)]
    return pd.DataFrame({"manager_id": block.manager_id, "win_probability": np.minimum(odds, 1)})


def title_odds(managers: DataFrame, history: DataFrame, block_managers: int = BLOCK_MANAGERS) -> DataFrame:
    """Chance of finishing first in the league, ties included, and expected final points, per manager.

    ``managers`` and ``history`` are the flattened tables. Managers without a
    league or without history are left out. The greatest gameweek in
    ``history`` counts as played, and every row of a manager's history is an
    equally likely result for each gameweek after it. In a league whose
    possible totals span more than ``MOST_TOTALS`` points, totals that fall into the
    same step count as ties.
    """
    latest = F.least(F.lit(SEASON_GAMEWEEKS), F.coalesce(F.max("gameweek"), F.lit(SEASON_GAMEWEEKS)))
    remaining = history.agg((F.lit(SEASON_GAMEWEEKS) - latest).cast("int")).scalar()
    scored = history.groupBy("manager_id", "points").agg(F.count("*").alias("n"))
    results = scored.groupBy("manager_id").agg(
        F.sort_array(F.collect_list(F.struct("points", "n"))).alias("results"),
        (F.sum(F.col("points") * F.col("n")) / F.sum("n")).alias("mean"),
    )
    own = managers.where("league_id <> 0").join(results, "manager_id").select(
        "manager_id", "league_id", F.col("overall_points").alias("current_points"), remaining.alias("remaining"), "mean",
        F.col("results.points").alias("points"), F.col("results.n").alias("weights"),
    )
    own = saved(own, "title-odds")
    # Below the best of all worst cases nobody can finish first.
    league = own.groupBy("league_id").agg(
        F.max(F.col("current_points") + F.col("remaining") * F.array_min("points")).alias("lo"),
        F.max(F.col("current_points") + F.col("remaining") * F.array_max("points")).alias("hi"),
        F.ceil(F.count("*") / block_managers).alias("blocks"),
    )
    placed = own.join(league, "league_id").withColumn("block", F.pmod(F.xxhash64("manager_id"), F.col("blocks")))
    key = ["league_id", "block"]
    large = placed.where("blocks > 1")
    logs = large.groupBy(*key).applyInPandas(_block_logs, "league_id long, place long, log_chance double")
    sums = logs.groupBy("league_id", "place").agg(F.sum("log_chance").alias("log_chance"))
    whole = sums.groupBy("league_id").agg(F.sort_array(F.collect_list(F.struct("place", "log_chance"))).alias("s"))
    parts = large.select(F.col("league_id").alias("league"), F.col("block").alias("part")).distinct()
    whole = parts.join(whole, F.col("league") == F.col("league_id")).select("league", "part", F.col("s.log_chance").alias("logs"))
    odds = placed.groupBy(*key).cogroup(whole.groupBy("league", "part")).applyInPandas(
        _block_odds, "manager_id long, win_probability double"
    )
    expected = F.col("current_points") + F.col("remaining") * F.col("mean")
    return own.join(odds, "manager_id").select(
        "manager_id", "league_id", "current_points", expected.alias("expected_points"), "win_probability"
    )


def player_forecast(player_stats: DataFrame) -> DataFrame:
    """Each player's forecast points for every gameweek held and the next one, beside the actual points.

    The forecast is the player's mean over earlier gameweeks, drawn towards the
    mean of all players. How far follows from those gameweeks too: the more
    players' results vary from week to week, and the less players differ, the
    more weeks it takes for their own mean to count. Players need an earlier
    row; nothing of the forecast gameweek itself or a later one is used.
    """
    scored = saved(
        player_stats.where(F.col("gameweek").between(1, SEASON_GAMEWEEKS))
        .groupBy("player_id", "gameweek")
        .agg(F.sum("total_points").alias("points")),
        "player-points",
    )
    following = scored.agg((F.max("gameweek") + 1).alias("gameweek")).where(F.col("gameweek") <= SEASON_GAMEWEEKS)
    weeks = scored.select("gameweek").union(following).distinct()
    later = F.explode(F.sequence(F.col("gameweek") + 1, F.lit(SEASON_GAMEWEEKS)))
    records = (
        scored.where(F.col("gameweek") < SEASON_GAMEWEEKS)
        .select("player_id", "points", later.alias("gameweek"))
        .join(weeks, "gameweek", "left_semi")
        .groupBy("gameweek", "player_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("points").alias("mean"),
            F.coalesce(F.var_samp("points") * (F.count("*") - 1), F.lit(0.0)).alias("spread"),
        )
    )
    everyone = records.groupBy("gameweek").agg(
        (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("overall"),
        F.try_divide(F.sum("spread"), F.sum(F.col("n") - 1)).alias("within"),
        F.coalesce(F.var_samp("mean"), F.lit(0.0)).alias("between"),
        F.avg(1 / F.col("n")).alias("noise"),
    )
    # Differences between players are what chance alone does not explain of their means.
    skill = F.col("between") - F.col("within") * F.col("noise")
    own = (
        F.when(F.col("within").isNull(), F.col("n") / (F.col("n") + FIRST_WEEKS))
        .when(skill > 0, F.col("n") * skill / (F.col("n") * skill + F.col("within")))
        .otherwise(0.0)
    )
    return (
        records.join(everyone, "gameweek")
        .join(scored, ["gameweek", "player_id"], "left")
        .select(
            "player_id",
            "gameweek",
            (F.col("overall") + own * (F.col("mean") - F.col("overall"))).alias("predicted_points"),
            F.col("points").alias("actual_points"),
        )
    )
