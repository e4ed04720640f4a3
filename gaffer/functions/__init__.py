"""Scalar column functions: labels, exact means, strict parsing, spines and paths."""

from gaffer.functions.columns import (
    SEASON_GAMEWEEKS,
    flag,
    gameweek_spine,
    manager_label,
    num,
    opt_num,
    parse_instant,
    parse_manager_id,
    request_path,
    rounded_mean,
    team_label,
    text,
)

__all__ = [
    "SEASON_GAMEWEEKS",
    "flag",
    "gameweek_spine",
    "manager_label",
    "num",
    "opt_num",
    "parse_instant",
    "parse_manager_id",
    "request_path",
    "rounded_mean",
    "team_label",
    "text",
]
