"""The league registry: typed-in manager ids, lookups and league admission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaffer.functions import gameweek_spine, opt_num, parse_manager_id, request_path
from gaffer.operators.components import connected_components
from gaffer.operators.flatten import flatten_leagues, flatten_members
from gaffer.operators.history import registered_managers
from gaffer.session import saved


def parse_manager_ids(id_requests: DataFrame) -> DataFrame:
    """Typed manager ids as integers; anything but a plain whole number in 64 bits is invalid."""
    mid = parse_manager_id("manager_text")
    return id_requests.select(
        "request_id", "arg_index", "manager_text", mid.alias("manager_id"), mid.isNotNull().alias("valid")
    )


def requested_ids(id_requests: DataFrame) -> DataFrame:
    """Distinct valid manager ids over all requests."""
    return parse_manager_ids(id_requests).where(F.col("valid")).select("manager_id").distinct()


def manager_registered(ids: DataFrame, members: DataFrame) -> DataFrame:
    """For each distinct id, whether the registry holds it."""
    known = registered_managers(members).withColumn("_known", F.lit(True))
    out = ids.select("manager_id").distinct().join(known, "manager_id", "left")
    return out.select("manager_id", F.coalesce(F.col("_known"), F.lit(False)).alias("registered"))


def league_summary(raw: DataFrame, leagues: DataFrame, members: DataFrame) -> DataFrame:
    """Every league id seen in landed documents or the registry: registered flag and member count."""
    seen = raw.select("league_id").unionByName(leagues.select("league_id"))
    ids = seen.where(F.col("league_id").isNotNull()).distinct()
    known = leagues.select("league_id").distinct().withColumn("_known", F.lit(True))
    sizes = members.groupBy("league_id").agg(F.count_distinct("manager_id").alias("_n"))
    out = ids.join(known, "league_id", "left").join(sizes, "league_id", "left")
    return out.select(
        "league_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_managers"),
    )


def resolve_league(parsed: DataFrame) -> DataFrame:
    """Per looked-up manager: is the newest lookup valid, and which league it resolves to.

    The newest entry row decides, whatever its status, so an older good
    fetch does not rescue a failed newest one. A valid lookup needs at least
    one league in ``league_set``; the first one is the manager's league.
    """
    entries = parsed.where((F.col("kind") == "entry") & F.col("manager_id").isNotNull())
    w = Window.partitionBy("manager_id").orderBy(F.desc("fetched_at"), F.desc("doc_id"))
    newest = entries.select("manager_id", "fetched_at", "doc_id", "valid", "doc").withColumn(
        "_rank", F.row_number().over(w)
    ).where(F.col("_rank") == 1)
    leagues = F.try_variant_get(F.col("doc"), "$.entry.league_set", "array<variant>")
    ok = F.col("valid") & F.coalesce(F.size(leagues) >= 1, F.lit(False))
    first = F.coalesce(F.try_variant_get(F.col("doc"), "$.entry.league_set[0]", "bigint"), F.lit(0).cast("bigint"))
    return newest.select(
        "manager_id",
        ok.alias("valid"),
        F.when(ok, first).otherwise(F.lit(0).cast("bigint")).alias("league_id"),
    )


def new_leagues(league_docs: DataFrame, leagues: DataFrame) -> DataFrame:
    """Current league documents of leagues the registry does not know yet."""
    return league_docs.join(leagues.select("league_id"), "league_id", "left_anti")


def register_leagues(league_docs: DataFrame, leagues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to admit: (new league rows, new membership rows with league_name).

    Only unseen leagues are admitted, with all their members; a known
    league adds nothing even when its document lists new members.
    """
    unseen = new_leagues(league_docs, leagues)
    league_rows = flatten_leagues(unseen)
    names = league_rows.select("league_id", "league_name")
    members = flatten_members(unseen)
    member_rows = members.join(names, "league_id").select(*members.columns, "league_name")
    return league_rows, member_rows


def registry_reconciliation(league_docs: DataFrame, leagues: DataFrame, members: DataFrame) -> DataFrame:
    """``joined``, ``left`` or ``kept`` per manager of each registered league that has a current document."""
    covered = league_docs.select("league_id").join(leagues.select("league_id"), "league_id", "left_semi").distinct()
    keys = ["league_id", "manager_id"]
    held = members.select(*keys).dropna().withColumn("held", F.lit(True))
    listed = flatten_members(league_docs).select(*keys).withColumn("held", F.lit(False))
    both = held.unionByName(listed).join(covered, "league_id", "left_semi").groupBy(*keys)
    seen = both.agg(F.bool_or("held").alias("held"), F.bool_or(~F.col("held")).alias("listed"))
    status = F.when(~F.col("held"), "joined").when(~F.col("listed"), "left").otherwise("kept")
    return seen.select(*keys, status.alias("status"))


def refresh_requests(members: DataFrame, horizon: Column | int) -> DataFrame:
    """Every document one refresh requests, up to the load horizon.

    Profiles per registered manager, squads per manager and gameweek
    1..horizon (generated per manager with ``explode``), and statistics per
    gameweek.
    """
    h = F.lit(horizon) if isinstance(horizon, int) else horizon
    managers = registered_managers(members)
    entry = managers.select(
        F.lit("entry").alias("kind"),
        "manager_id",
        F.lit(None).cast("int").alias("gameweek"),
        request_path("entry", manager_id="manager_id").alias("path"),
    )
    squads = managers.select("manager_id", F.explode(gameweek_spine(h)).alias("gameweek")).select(
        F.lit("picks").alias("kind"),
        "manager_id",
        "gameweek",
        request_path("picks", manager_id="manager_id", gameweek="gameweek").alias("path"),
    )
    spark = members.sparkSession
    live = spark.range(1).select(F.explode(gameweek_spine(h)).alias("gameweek")).select(
        F.lit("live").alias("kind"),
        F.lit(None).cast("bigint").alias("manager_id"),
        "gameweek",
        request_path("live", gameweek="gameweek").alias("path"),
    )
    return entry.unionByName(squads).unionByName(live)


def league_groups(members: DataFrame, member_rows: DataFrame, entry_docs: DataFrame) -> DataFrame:
    """Groups of leagues that managers link by playing in several, named by their smallest league.

    Memberships come from the registry, from current league documents and from
    the leagues that current entry documents list. Unregistered leagues and
    managers count too, since they can be the link. Chains of leagues are
    followed to their ends; a league that shares no manager is its own group.
    """
    keys = ["league_id", "manager_id"]
    listed = entry_docs.select(
        F.explode(F.try_variant_get("doc", "$.entry.league_set", "array<variant>")).alias("league"), "manager_id"
    ).select(opt_num(F.col("league"), "$").alias("league_id"), "manager_id")
    memberships = saved(
        members.select(*keys).union(member_rows.select(*keys)).union(listed).dropna().distinct(), "league-groups"
    )
    # Linking each of a manager's leagues to the smallest one connects them all.
    smallest = memberships.groupBy("manager_id").agg(F.min("league_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = memberships.join(smallest, "manager_id").select(F.col("league_id").alias("a"), "b")
    roots = connected_components(links).select(F.col("node").alias("league_id"), F.col("root").alias("group_id"))
    group = F.coalesce("group_id", "league_id").alias("group_id")
    grouped = memberships.join(roots, "league_id", "left").select("league_id", "manager_id", group)
    leagues = grouped.select("league_id", "group_id").distinct()
    sizes = leagues.groupBy("group_id").agg(F.count("*").alias("n_leagues"))
    people = grouped.select("group_id", "manager_id").distinct().groupBy("group_id").agg(F.count("*").alias("n_managers"))
    return (
        leagues.join(sizes, "group_id").join(people, "group_id").select("league_id", "group_id", "n_leagues", "n_managers")
    )
