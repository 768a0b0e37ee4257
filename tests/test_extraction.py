"""Tests for extracting data from individual HTML pages.

All markup, both valid and malformed, is synthetic. A few examples use a real player's
published career statistics.
"""

import random
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

from hypothesis import given, settings
from hypothesis import strategies as st

from careerlake.operators import extraction, page_checks
from careerlake.schemas import AWARDS, PAGE_FIELDS, PER_GAME_STATS
from tests.support import (
    assert_same_rows,
    collect_dicts,
    frame,
    collect_tuples,
    player_url,
)

STAT_MARKER = 'data-stat="pts_per_g"'
TABLE_HEADER = f"<thead><tr><th {STAT_MARKER}>PTS</th></tr></thead>"


def create_pages_df(spark, texts):
    return frame(
        spark, "player_pages", [(f"{i:05d}", text) for i, text in enumerate(texts)]
    )


def row(label: str, attributes: str = "", **stats) -> str:
    cells = "".join(
        f'<td data-stat="{stat}">{text}</td>' for stat, text in stats.items()
    )
    return f"<tr{attributes}><th>{label}</th>{cells}</tr>"


def build_career_table_html(**stats) -> str:
    return f"<table><tfoot>{row('Career', **stats)}</tfoot></table>"


def assert_extracted_values(spark, cases: dict, operator, *columns: str) -> None:
    """Assert that each page yields its expected value or tuple (None if it has no output row)."""
    result_df = operator(create_pages_df(spark, cases)).select("url", *columns)
    actual = {
        int(url): tuple(values) if values[1:] else values[0]
        for url, *values in collect_tuples(result_df)
    }
    for i, (page, expected) in enumerate(cases.items()):
        assert actual.get(i) == expected, (page or "")[:300]


def per_game_tables(pages):
    return extraction.extract_tables_by_marker(pages, ["pts_per_g"])


def test_urls_lowercase_only_the_directory_initial(spark):
    player_ids = ["vrelusk01", "Vrelusk01", "Žab 1 ", "😀x", ""]
    roster_df = frame(spark, "roster", [(player_id, "n") for player_id in player_ids])
    assert [
        r[2] for r in collect_tuples(extraction.with_urls(roster_df, "http://site/"))
    ] == [
        "http://site/players/v/vrelusk01.html",
        "http://site/players/v/Vrelusk01.html",
        "http://site/players/ž/Žab 1 .html",
        "http://site/players/😀/😀x.html",
        None,
    ]


def test_extracts_table_enclosing_marker(spark):
    table = f"<table><td {STAT_MARKER}>1</td></table>"
    single_quoted = "<table data-stat='pts_per_g'></table>"
    cases = {
        table: table,
        f"<table>other</table><!-- {table} --><table></table>": table,
        f"<TaBLE><!--<td {STAT_MARKER}>--></TABLE>": f"<TaBLE><td {STAT_MARKER}></TABLE>",
        f"<table {STAT_MARKER}>-<!---></table>": f"<table {STAT_MARKER}></table>",
        f"😀İ{single_quoted}": single_quoted,
        single_quoted + table: table,
        f"<style>[{STAT_MARKER}]</style>{table}": None,
        table.replace("data-stat", "DATA-STAT"): None,
        table.replace("pts_per_g", "pts_per_g2"): None,
        table.removesuffix(">"): None,
        "": None,
        None: None,
    }
    assert_extracted_values(spark, cases, per_game_tables, "table_html")


def test_table_search_is_limited_to_fixed_distance_from_marker(spark):
    def build_padded_table(chars_before: int, chars_after: int) -> str:
        return (
            "<table".ljust(chars_before, "😀")
            + STAT_MARKER.ljust(chars_after - len("</table>"), "é")
            + "</table>"
        )

    largest_table = build_padded_table(49_999, 99_999)
    cases = {
        f"x{largest_table}x": largest_table,
        build_padded_table(50_000, 50): None,
        build_padded_table(50, 100_000): None,
    }
    assert_extracted_values(spark, cases, per_game_tables, "table_html")


def test_career_row_lookup_prefers_footer_then_body_then_class(spark):
    season_row = row("1999-00", g=1)
    career_row = row("Career", g=2)
    years_row = row("15 Yrs", g=3)
    class_row = row("Total", ' class="x CareerTotal"')
    cases = {
        f"<tbody>{career_row}</tbody><tfoot>{years_row}{career_row}</tfoot>": (
            "footer",
            3,
            "15 Yrs",
        ),
        f"<tbody>{career_row}</tbody><tfoot>{career_row}</tfoot>": (
            "footer",
            3,
            "Career",
        ),
        f"<tbody>{season_row}{career_row}</tbody><tfoot>{row('Career')}</tfoot>": (
            "body",
            3,
            "Career",
        ),
        f"<tfoot>{row(' 2&nbsp;<b>Yrs</b>', g=1)}</tfoot>": ("footer", 2, "2Yrs"),
        f"<tfoot>{row('Car<i>eer</i>', g=1)}</tfoot>": ("footer", 2, "Career"),
        f"<tbody><tr></tr>{class_row}</tbody>": ("class", 3, "Total"),
        "<TR CLASS=career></TR>": ("class", 2, None),
        f"<tfoot>{season_row}</tfoot><tfoot>{career_row}</tfoot>": None,
        f"<tbody>{season_row}</tbody><tbody>{career_row}</tbody>": None,
        f"<tfoot>{row('1 Yr', g=1)}{row('career', g=1)}{row('x 3 Yrs', g=1)}</tfoot>": None,
        f"<tfoot>{row('a', ' title="Career" data-class="career"', g=1)}</tfoot>": None,
        career_row: None,
    }
    cases = {
        f"<table>{TABLE_HEADER}{inner_html}</table>": expected
        for inner_html, expected in cases.items()
    }

    def extract_per_game_career_rows(pages):
        return extraction.extract_career_rows(per_game_tables(pages))

    assert_extracted_values(
        spark, cases, extract_per_game_career_rows, "found_by", "row_no", "label"
    )


def test_field_uses_text_of_first_matching_data_cell(spark):
    cases = {
        '<td data-stat="g"> 1 <b> 2 </b></td>': "12",
        '<td data-stat="g">1</td><td data-stat="g">2</td>': "1",
        '<td data-stat="g">&nbsp;</td><td data-stat="g">2</td>': None,
        '<th data-stat="g">1</th>': None,
        '<td data-stat="G">1</td><td data-stat="gs">2</td>': None,
        """<td tip='data-stat="g"'>1</td><TD tip="a > <td>" DATA-STAT='g'>1,204</TD>""": "1,204",
        '<td data-stat="g">&amp;lt; &lt;b&gt; a < b &am<i>p;</i></td>': "&lt; <b> a < b &amp;",
    }
    template = f"<table>{TABLE_HEADER}<tfoot><tr><td>Career</td>%s</tr></tfoot></table>"

    def with_per_game_stats(pages):
        return extraction.with_career_stats(pages, {"pts_per_g": PER_GAME_STATS})

    pages = {template % cells: text for cells, text in cases.items()}
    assert_extracted_values(spark, pages, with_per_game_stats, "games_played")


def test_extracts_position(spark):
    cases = {
        "Position: Point Guard • Shoots: Right": "Point Guard",
        "Position: Center and Power Forward": "Center",
        "Position: Center. Position:\u00a0Point\n Guard": "Point\n Guard",
        "Position: Center Position: <strong> guard ▪ Left</strong>": "guard",
        "Position: <strong>• x</strong> Position: <strong>y</strong> Position: Wing": "Wing",
        f"Position: <strong>{'😀' * 29}</strong>": "😀" * 29,
        f"Position: <strong>{'x' * 30}</strong>": None,
        "<strong>Position:</strong> Center": None,
        "Position:&nbsp;Center": None,
        None: None,
    }
    assert_extracted_values(spark, cases, extraction.extract_fields, "position")


def test_extracts_years_active(spark):
    cases = {
        "2003-2023": "2003-2023",
        "2003-Present, and later 2000 -\u00a02024": "2000-2024",
        "1999 - Present 2001-Present": "1999-Present",
        "1999-2001-Present": "1999-2001",
        "55501-20417": "5501-2041",
        "2003-04 2003–2010 2003-present ١٩٩٩-٢٠٠٠": None,
        None: None,
    }
    assert_extracted_values(spark, cases, extraction.extract_fields, "years_active")


def test_extracts_award_counts(spark):
    cases = {
        "<li>4× NBA MVP</li><li>19× NBA All-Star</li><li>18× All-NBA</li>": (
            0,
            4,
            19,
            18,
        ),
        "2x MVP< 5x NBA MVP 7 x\u00a0NBA  Most Valuable\nPlayer": (0, 7, 0, 0),
        "3x All-Star 1x NBA All-Star 9x NBA All-Star": (0, 0, 1, 0),
        "006x NBA champion 2x NBA Champ 3x MVP\n": (6, 3, 0, 0),
        "6x Finals MVP 14x All Star 4&times; NBA MVP 2X All-NBA 2x MVPs 2x MVP": (
            0,
            0,
            0,
            0,
        ),
        f"{2**63}x NBA All-Star 2x All-Star {2**63 - 1}x All-NBA": (
            0,
            0,
            None,
            2**63 - 1,
        ),
        None: (0, 0, 0, 0),
    }
    assert_extracted_values(spark, cases, extraction.with_award_counts, *AWARDS)


def test_invalid_number_nulls_only_its_own_field(spark):
    both_failed = (None, None, "games_played,points_per_game")
    cases = {
        ("0", "0.0"): (0, 0.0, ""),
        ("+7", "-.541"): (7, -0.541, ""),
        ("", "5."): (None, 5.0, ""),
        ("1,421", "1E2"): (None, 100.0, "games_played"),
        ("3", "1e999"): (3, None, "points_per_game"),
        ("82.0", "nan"): both_failed,
        (str(2**63), "1.5d"): both_failed,
        ("1_000", "−1"): both_failed,
        ("٣", "."): both_failed,
    }
    cases = {
        build_career_table_html(g=games, pts_per_g=points): expected
        for (games, points), expected in cases.items()
    }
    assert_extracted_values(
        spark,
        cases,
        extraction.with_metrics,
        "games_played",
        "points_per_game",
        "failed_fields",
    )


def test_extracts_one_record_per_page(spark):
    advanced_table = build_career_table_html(
        per=27.1, ts_pct=".586", bpm=8.8, ws=251.9, ws_per_48=0.244, vorp=145.2
    )
    page = f"""<p>Position: Small Forward</p><p>2003-Present</p>
        <li>4× NBA MVP</li><li>19× NBA All-Star</li>
        {build_career_table_html(g=1421, pts_per_g=27.2, trb_per_g=7.5, ast_per_g=7.3)}
        <!-- {advanced_table} -->"""
    roster_df = frame(
        spark, "roster", [("full01", "A"), ("bare01", "B"), ("none01", "C"), ("", "D")]
    )
    pages = [
        (player_url("full01"), page),
        (player_url("bare01"), None),
        (player_url("other01"), page),
    ]
    expected_metrics = (
        1421,
        27.2,
        7.5,
        7.3,
        0.586,
        27.1,
        8.8,
        251.9,
        0.244,
        145.2,
        None,
        4,
        19,
        None,
    )
    assert_same_rows(
        extraction.player_records(roster_df, frame(spark, "player_pages", pages)),
        [
            (
                "full01",
                "A",
                player_url("full01"),
                *expected_metrics,
                "Small Forward",
                "2003-Present",
            ),
            ("bare01", "B", player_url("bare01"), *[None] * len(PAGE_FIELDS)),
        ],
    )


def test_season_rows_use_advanced_stats_from_first_matching_season_row(spark):
    per_game_rows = row("1997-98", team_id="A", g=10, pts_per_g=2) + row(
        "1997-98", g="x"
    )
    per_game_rows += row("1998-99", g=30, pts_per_g=6) + row("1998-999", g=1)
    advanced_rows = (
        row("1997-99", per=1) + row("1997-98", per=15.5, ws="?") + row("1997-98", per=9)
    )
    career_row = row("Career", g=40, pts_per_g=5.1)
    page = f"<table><tbody>{per_game_rows}{career_row}</tbody></table><table>{advanced_rows}</table>"
    pages_df = create_pages_df(spark, [page])
    assert collect_tuples(
        extraction.extract_season_rows(pages_df).drop("url", "trb_per_g", "ast_per_g")
    ) == [
        (1, 1997, "A", 10, 2.0, 15.5, None),
        (2, 1997, None, None, None, 15.5, None),
        (3, 1998, None, 30, 6.0, None, None),
    ]
    reconciliation_df = page_checks.reconcile_career_rows(pages_df)
    assert collect_tuples(reconciliation_df) == [
        ("00000", 40, 40, True, 5.0, 5.1, True)
    ]


def test_names_matching_after_normalization_are_variants(spark):
    headings = {
        "<h1>Zoë O&#39;Neil</h1>": "same",
        "<H1 class='a>b'> <span>ZOE</span> oneil </H1>": "variant",
        "<h1>Zoe\u0308 O'Neil</h1><h1>Other</h1>": "variant",
        "<h1>Zoë O'Neil 2</h1>": "different",
        "<h1>Zoë O'Neil": "no_name",
        "<h1> </h1><h1>Zoë O'Neil</h1>": "no_name",
        None: "no_name",
    }
    roster_df = frame(
        spark, "roster", [(f"p{i}", "Zoë O'Neil") for i in range(len(headings))]
    )
    pages_df = frame(
        spark,
        "player_pages",
        [(player_url(f"p{i}"), h) for i, h in enumerate(headings)],
    )
    results = sorted(
        collect_tuples(page_checks.check_roster_names(roster_df, pages_df))
    )
    assert [match_status for *_, match_status in results] == list(headings.values())


class TableCellParser(HTMLParser):
    """Reference implementation that extracts table cells with the standard library HTML parser."""

    def __init__(self, table: str):
        super().__init__()
        self.cells = []
        self.section = None
        self.row_no = 0
        self.cell_no = 0
        self.open = False
        self.piece = ""
        self.feed(table)

    def end_piece(self):
        if self.open:
            self.cells[-1][-1] += self.piece.strip()
        self.piece = ""

    def handle_starttag(self, tag, attrs):
        self.end_piece()
        if tag in ("thead", "tbody", "tfoot"):
            self.section = tag
        elif tag == "tr":
            self.row_no, self.cell_no = self.row_no + 1, 0
        elif tag in ("td", "th"):
            self.cell_no, self.open = self.cell_no + 1, True
            stat = dict(attrs).get("data-stat")
            self.cells.append([self.row_no, self.cell_no, self.section, tag, stat, ""])

    def handle_endtag(self, tag):
        self.end_piece()
        self.section = None if tag == self.section else self.section
        self.open = self.open and tag not in ("td", "th")

    def handle_data(self, data):
        self.piece += data


def generate_random_table(rng: random.Random) -> str:
    noise_attrs = ['tip="<td> > </tr>"', "x='data-stat=\"no\"'", "hidden", "n = 3"]
    noise_attrs += ['xdata-stat="no"', 'q="it\'s"']
    stat_attrs = [
        'data-stat="g"',
        "DATA-STAT='a>b'",
        'data-stat = ""',
        "data-stat=ws",
        "",
    ]
    texts = ["1", " ", "\n", "&nbsp;", "\u2003", "&amp;", "&lt;i&gt;", "&amp;nbsp;"]
    texts += ["😀", "a b", " < ", ">", "'"]
    inline_tags = ["<b>", "</b>", "<br/>", '<a href="x>y">', "<track>", "<thing>"]

    def build_element(name: str, content: str, *attributes: str) -> str:
        all_attrs = [*attributes, *rng.sample(noise_attrs, rng.randrange(3))]
        start_tag, end_tag = (rng.choice([name, name.upper()]) for _ in range(2))
        return f"<{' '.join([start_tag, *rng.sample(all_attrs, len(all_attrs))])}>{content}</{end_tag}>\n"

    def repeat_randomly(builder) -> str:
        return "".join(builder() for _ in range(rng.randrange(4)))

    def build_cell() -> str:
        content = "".join(rng.choices(texts + inline_tags, k=rng.randrange(7)))
        return build_element(rng.choice(["td", "th"]), content, rng.choice(stat_attrs))

    def build_section() -> str:
        name = rng.choice(["thead", "tbody", "tfoot", None])
        rows = repeat_randomly(lambda: build_element("tr", repeat_randomly(build_cell)))
        return build_element(name, rows) if name else rows

    return f"<table {STAT_MARKER}>{repeat_randomly(build_section)}</table>"


def test_cells_match_reference_parser_on_random_tables(spark):
    rng = random.Random(0)
    tables = [generate_random_table(rng) for _ in range(1500)]
    expected = [
        (f"{i:05d}", "pts_per_g", *cell[:-1], cell[-1] or None)
        for i, table in enumerate(tables)
        for cell in TableCellParser(table).cells
    ]
    assert len(expected) > 3000
    assert_same_rows(
        extraction.extract_table_cells(per_game_tables(create_pages_df(spark, tables))),
        expected,
    )


HTML_FRAGMENTS = [
    "<table>",
    "</table>",
    STAT_MARKER,
    'data-stat="per"',
    "<tfoot>",
    "<tr",
    "<td ",
    "</td>",
]
HTML_FRAGMENTS += [">", "<", '"', "=", "<!--"]
HTML_FRAGMENTS += ["Career", "1999-00", "9" * 30, "x NBA MVP", "Position: ", "&"]


def assert_extraction_does_not_raise(spark, texts) -> None:
    pages_df = create_pages_df(spark, texts)
    assert len(collect_dicts(extraction.extract_fields(pages_df))) == len(texts)
    extraction.extract_table_cells(
        extraction.extract_tables_by_marker(pages_df)
    ).toArrow()
    extraction.extract_season_rows(pages_df).toArrow()


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(max_size=4), min_size=5, max_size=20),
    st.randoms(use_true_random=True),
)
def test_extraction_does_not_raise_on_fuzzed_input(spark, random_fragments, rng):
    assert_extraction_does_not_raise(
        spark,
        [
            "".join(rng.choices(HTML_FRAGMENTS + random_fragments, k=60))
            for _ in range(500)
        ],
    )


def test_long_repetitive_pages_do_not_overflow_stack_or_hang(spark):
    fillers = [
        "<b>",
        "<td>",
        "<tr>",
        "<tfoot>",
        " ",
        "9",
        "<",
        "<a ",
        "a=b ",
        '="',
        "&nbsp;",
    ]
    template = f"<table {STAT_MARKER}><tfoot><tr><td data-stat='g'>Career%s.</td></tr></tfoot></table>"
    assert_extraction_does_not_raise(
        spark, [template % (filler * (90_000 // len(filler))) for filler in fillers]
    )


def test_character_references_are_decoded_exactly_once(spark):
    code_points = [
        0,
        9,
        38,
        60,
        65,
        128,
        129,
        159,
        160,
        233,
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
        10**30,
    ]
    texts = [f"&{name}" for name in html5 if name.endswith(";")]
    texts += [
        template.format(n)
        for n in code_points
        for template in ("&#{};", "&#x{:x};", "&#X00000000{:X};")
    ]
    texts += [
        "&#38;lt;",
        "&&#108;t;",
        "&#60;b&#62;",
        "&AMP;amp;",
        "&xyz;",
        "&#;",
        "&#x;",
        "&;",
    ]
    cases = {
        build_career_table_html(pts_per_g=f"({text})"): f"({unescape(text)})"
        for text in texts
    }
    assert_extracted_values(
        spark, cases, extraction.with_career_stats, "points_per_game"
    )
