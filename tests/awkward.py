"""Small synthetic input tables with ties, boundary values and one heavily skewed player id."""

import json
import random

from careerlake.schemas import (
    ADVANCED_STATS,
    AWARDS,
    DOUBLE_METRICS,
    METRICS,
    PER_GAME_STATS,
)
from tests.support import INF, NAN, after, player_url

EDGE_CASE_IDS = [
    "",
    "Ab01",
    "ab01 ",
    "ab01\n",
    "é01",
    "Ž01",
    "😀1",
    "￮1",
    "a'\"\\1",
    "a/b1",
    "null",
]
IDS = [*EDGE_CASE_IDS, *(f"ab{number:02d}" for number in range(110))]
TEXTS = ["", " a ", 'a,"b"\r\nc', "Center", "center", "Point Guard"]
YEARS = [
    "1989-1999",
    "1980-Present",
    "1990-1980",
    "0005-0001",
    "9999-Present",
    "1980-1981\n",
    None,
]
FINITE_VALUES = [0.0, -0.0, 0.3, 0.5, 0.7, -10.0, 15.0, 15.5, 1e6, 1e-7]
METRIC_VALUES = [None, NAN, INF, -INF, *FINITE_VALUES]
CELLS = ["", "0", "+7", "12", "82", ".5", "0.4", "5.", "-3.5", "1e1", "1,204", "n/a"]
TIMESTAMPS = [
    after(days=days, microseconds=offset)
    for days in (-30_000, 0, 7, 14, 60.5, 62.75, 77, 84, 90)
    for offset in (-1, 0, 1)
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_ids() -> list[str]:
        return [player_id for player_id in IDS if rng.random() < 0.85]

    def skewed_id() -> str:
        return "ab00" if rng.random() < 1 / 3 else choice(IDS)

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=20) + [choice(rows)] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def make_record(player_id: str) -> dict:
        metric_values = choice([METRIC_VALUES, FINITE_VALUES])
        return {
            "player_id": player_id,
            "name": choice(TEXTS),
            "url": player_url(player_id),
            "games_played": choice([None, -1, 0, 82, 1500, 3 * 10**9]),
            **{metric: choice(metric_values) for metric in DOUBLE_METRICS},
            **{award: choice([None, None, 0, 1, 2]) for award in AWARDS},
            "position": choice([None, *TEXTS]),
            "years_active": choice(YEARS),
        }

    def make_html_table(stats) -> str:
        def make_row(label: str) -> str:
            cells = "".join(
                f'<td data-stat="{stat}">{choice(CELLS)}</td>' for stat in stats
            )
            return f"<tr><th>{label}</th>{cells}</tr>"

        body = "".join(
            make_row(choice(["1990-91", "1991-92", "Career"]))
            for _ in range(choice([0, 3]))
        )
        return f"<table><tbody>{body}</tbody><tfoot>{make_row(choice(['2 Yrs', '1 Yr']))}</tfoot></table>"

    def make_page() -> str | None:
        biography = (
            f"<h1>{choice(TEXTS)}</h1>Position: {choice(TEXTS)}. {choice(YEARS)}"
        )
        biography += f" {choice('02')}x MVP"
        full_page = (
            biography
            + make_html_table(PER_GAME_STATS.values())
            + make_html_table(ADVANCED_STATS.values())
        )
        return choice([None, "", biography, full_page, full_page, full_page, full_page])

    def make_log_line(request_id: int, url: str, attempt: int) -> tuple:
        status = choice([None, 199, 200, 200, 200, 399, 400, 403, 404, 500])
        html = choice([make_page(), "same", "same"])
        elapsed = choice([None, 5, 2**31 - 1])
        return (
            request_id,
            url,
            attempt,
            status,
            html,
            elapsed,
            choice(TIMESTAMPS),
            choice(TIMESTAMPS),
        )

    base_records = {player_id: make_record(player_id) for player_id in IDS}

    def make_change(change_id: int) -> dict:
        player_id = skewed_id()
        deleted = rng.random() < 0.15
        content = choice([make_record(player_id), *[base_records[player_id]] * 3])
        timestamps = {
            "changed_at": choice(TIMESTAMPS),
            "received_at": choice(TIMESTAMPS),
        }
        return {"change_id": change_id, "deleted": deleted, **timestamps, **content}

    def make_lake_object(player_id: str) -> tuple:
        key = choice(
            ["bronze/players/%s.json"] * 4 + ["bronze/%s.json", "raw/pages/x%s.html"]
        )
        content = json.dumps(
            make_record(choice([player_id, player_id, "ab01"])), indent=2
        ).encode()
        return (
            key % player_id,
            choice([content] * 4 + [content[:-1], b"", b"\xff"]),
            choice(TIMESTAMPS),
        )

    def make_season_line(key: tuple) -> tuple:
        counts = (
            choice([None, -1, 0, 1, 82, 2**31 - 1]),
            choice([None, 0, 1, 900, 3000]),
        )
        return (
            *key,
            choice([None, 20]),
            *counts,
            *(choice(METRIC_VALUES[:-2]) for _ in range(8)),
        )

    def make_season_key() -> tuple:
        season_team = choice([-5, 1990, 1991, 1994, 1995, 2**31 - 1]), rng.randrange(20)
        return skewed_id(), *choice([(1990, 0), season_team, season_team])

    base_vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(8)]

    def make_embedding() -> list | None:
        scale = choice([1, 1, 4, 2.0**-100, 2.0**100])
        vector = [scale * value for value in choice(base_vectors)]
        return choice([vector] * 6 + [None, vector[1:], [0.0] * 64, [NAN, *vector[1:]]])

    requests = [(request_id, player_url(skewed_id())) for request_id in range(250)]
    awards = [None, " MVP ", "championship", "x"]
    weights = [None, NAN, INF, -1.0, 0.0, 0.5, 2.0, 2.0]
    return {
        "roster": [(player_id, choice(TEXTS)) for player_id in sample_ids()],
        "watchlist": [(player_id, "") for player_id in sample_ids()],
        "player_pages": [
            (player_url(player_id), make_page()) for player_id in sample_ids()
        ],
        "fetch_log": with_duplicates(
            [
                make_log_line(*request, n)
                for request in requests
                for n in rng.sample(range(-1, 6), 3)
            ]
        ),
        "lake_objects": [make_lake_object(player_id) for player_id in sample_ids()],
        "bronze_players": [
            make_record(p) | {"scraped_at": choice(TIMESTAMPS)} for p in sample_ids()
        ],
        "record_changes": with_duplicates(
            [make_change(change_id) for change_id in range(-5, 500)]
        ),
        "season_lines": with_duplicates(
            [*map(make_season_line, sorted({make_season_key() for _ in range(500)}))]
        ),
        "official_awards": [
            (choice([None, skewed_id()]), choice([None, 1, 2]), choice(awards))
            for _ in range(300)
        ],
        "weight_sets": [
            (
                choice(["baseline", "Baseline", "", "it's", "😀"]),
                choice([*METRICS, "x"]),
                choice(weights),
            )
            for _ in range(60)
        ],
        "compare_requests": with_duplicates(
            [
                (n, choice(TIMESTAMPS), skewed_id(), choice([None, "x", *IDS]))
                for n in range(200)
            ]
        ),
        "player_vectors": [(player_id, make_embedding()) for player_id in sample_ids()],
        "fetcher_attempts": with_duplicates(
            [
                (
                    n,
                    1,
                    choice([None, 0, 0, 1, n]),
                    "u",
                    choice([None, 200, 403]),
                    choice(TIMESTAMPS),
                    None,
                )
                for n in range(400)
            ]
        ),
    }
