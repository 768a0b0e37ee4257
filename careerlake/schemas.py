"""Player record fields, metric names and input table schemas."""

from collections.abc import Mapping

# Record field -> `data-stat` attribute of its source HTML table cell.
PER_GAME_STATS = {
    "games_played": "g",
    "points_per_game": "pts_per_g",
    "rebounds_per_game": "trb_per_g",
    "assists_per_game": "ast_per_g",
}
ADVANCED_STATS = {
    "player_efficiency_rating": "per",
    "true_shooting_pct": "ts_pct",
    "box_plus_minus": "bpm",
    "win_shares": "ws",
    "win_shares_per_48": "ws_per_48",
    "value_over_replacement": "vorp",
}

DOUBLE_METRICS = (
    "points_per_game",
    "rebounds_per_game",
    "assists_per_game",
    "true_shooting_pct",
    "player_efficiency_rating",
    "box_plus_minus",
    "win_shares",
    "win_shares_per_48",
    "value_over_replacement",
)
AWARDS = ("championships", "mvp_awards", "all_star_selections", "all_nba_selections")
PERFORMANCE_METRICS = ("games_played", *DOUBLE_METRICS)
METRICS = (*PERFORMANCE_METRICS, *AWARDS)

IDENTITY_FIELDS = ("player_id", "name", "url")
PAGE_FIELDS = (*METRICS, "position", "years_active")
RECORD_FIELDS = (*IDENTITY_FIELDS, *PAGE_FIELDS)
RECORD_TYPES = {
    field: (
        "double"
        if field in DOUBLE_METRICS
        else "bigint" if field in METRICS else "string"
    )
    for field in RECORD_FIELDS
}

EMBEDDING_SIZE = 64

# Object key prefixes for player records and saved pages.
RECORD_FOLDER = "bronze/players"
PAGE_FOLDER = "raw/pages"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


RECORD_SCHEMA = to_ddl(RECORD_TYPES)
BRONZE_SCHEMA = f"{RECORD_SCHEMA}, scraped_at timestamp_ntz"

INPUT_SCHEMAS = {
    "roster": "player_id string, name string",
    "watchlist": "player_id string, name string",
    "player_pages": "url string, html string",
    "fetch_log": (
        "request_id bigint, url string, attempt int, status int, html string, elapsed_ms int, "
        "fetched_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "fetcher_attempts": (
        "request_id bigint, attempt int, fetcher_id bigint, url string, status int, "
        "started_at timestamp_ntz, elapsed_ms int"
    ),
    "lake_objects": "object_key string, content binary, modified_at timestamp_ntz",
    "bronze_players": BRONZE_SCHEMA,
    "record_changes": (
        "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, deleted boolean, "
        + RECORD_SCHEMA
    ),
    "season_lines": (
        "player_id string, season int, team_id bigint, age int, g int, mp int, pts_per_g double, "
        "trb_per_g double, ast_per_g double, per double, ts_pct double, bpm double, ws double, "
        "vorp double"
    ),
    "official_awards": "player_id string, season int, award string",
    "weight_sets": "scenario string, metric string, weight double",
    "compare_requests": (
        "compare_id bigint, requested_at timestamp_ntz, left_id string, right_id string"
    ),
    "player_vectors": "player_id string, embedding array<float>",
}
