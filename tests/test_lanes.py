"""Lane rules, valid-lane test, registration flag and half-up rounding, on rows built here."""

from __future__ import annotations

import duckdb
import pytest

from lanelens.functions.lanes import is_valid_lane, standardize_lane_type, with_lane
from lanelens.functions.numbers import rate_pct, share_2dp
from lanelens.functions.users import registration_flag
from lanelens.plans.reference_sql import lane_case

# (raw type, raw name, screen, expected with screen, expected without screen)
CASES = [
    ("catalogue", "Weil du Nordwind gesehen hast", "home", "becauseyouwatchedlane", "becauseyouwatchedlane"),
    ("catalogue", "WEIL DU X GESEHEN HAST", None, "becauseyouwatchedlane", "becauseyouwatchedlane"),
    ("standard", "Entdecke Neues", None, "becauseyouwatchedlanediscovery", "becauseyouwatchedlanediscovery"),
    ("big_teaser", "Aufmacher", None, "bigteaserlane", "bigteaserlane"),
    ("bigXteaser", "Aufmacher", None, "bigteaserlane", "bigteaserlane"),
    ("BigTeaserLane", None, None, "bigteaserlane", "bigteaserlane"),
    ("seasonlane", "trailers", None, "trailerandclipslane", "trailerandclipslane"),
    ("seasonlane", "Staffel", None, "seasonlane", "seasonlane"),
    ("trailer & clips", "Clips", None, "trailerandclipslane", "trailerandclipslane"),
    ("extras", "NaN", None, "trailerandclipslane", "trailerandclipslane"),
    ("extras", "nan", None, "extras", "extras"),
    ("standard", "Sport HIGHLIGHTS", None, "highlightslane", "highlightslane"),
    ("bookmark", "Meine Liste", None, "bookmarklane", "bookmarklane"),
    ("channel", "Sender", None, "channellane", "channellane"),
    ("mediatek", "Mediathek", None, "channellane", "channellane"),
    ("searchlane", "Suchergebnisse", None, "searchresult", "searchresult"),
    ("Searchlane", "x", None, "Searchlane", "Searchlane"),
    ("list", "search results", None, "searchresult", "searchresult"),
    ("catalogue", "Krimi", "Search", "searchresult", "genrelane"),
    ("Catalogue", "Neu", "search", "searchresult", "Catalogue"),
    ("episode", "Folgen", None, "seasonlane", "seasonlane"),
    ("season", "Staffel 2", None, "seasonlane", "seasonlane"),
    ("folgen", "Alle Folgen", None, "seasonlane", "seasonlane"),
    ("MoreLikeThis", "Mehr davon", None, "morelikethis", "morelikethis"),
    ("detail", "ÄHNLICHE VIDEOS", None, "morelikethis", "morelikethis"),
    ("recoforyoulane", "Empfehlungen für dich", None, "recoforyoulane", "recoforyoulane"),
    ("reco", "Empfehlungen FÜR DICH", None, "recoforyoulane", "recoforyoulane"),
    ("RFY", "Nur für dich", None, "recoforyoulane", "recoforyoulane"),
    ("live", "Jetzt live", None, "livelane", "livelane"),
    ("sportlivelane", "Live Sport", None, "livelane", "livelane"),
    ("navigation", "Live-TV", None, "livelane", "livelane"),
    ("standard", "Beliebt auf Joyn", None, "popularonjoynlane", "popularonjoynlane"),
    ("standard", "Neu und beliebt", None, "standardlane", "standardlane"),
    ("standard ", "Neu und beliebt", None, "standard ", "standard "),
    ("resume", "Weiterschauen", None, "resumelane", "resumelane"),
    ("hero", "Startseite", None, "herolane", "herolane"),
    ("hero lane", "Startseite Kids", None, "herolane", "herolane"),
    ("HeroLane", "Startseite Serien", None, "herolane", "herolane"),
    ("featured", "Im Rampenlicht", None, "featuredlane", "featuredlane"),
    ("grid", "Neue Filme", None, "filmegrid", "filmegrid"),
    ("grid", "Neue Serien", None, "grid", "grid"),
    ("grıd", "Raster", None, "grid", "grid"),
    ("compilation", "Sammlung", None, "grid", "grid"),
    ("-1", "unbekannt", None, "undefined", "undefined"),
    ("", "leer", None, "undefined", "undefined"),
    ("list", "Liste", None, "undefined", "undefined"),
    ("detailhero", "Detail", None, "detailhero", "detailhero"),
    ("detailHero", "Detail", None, "detailhero", "detailhero"),
    ("navigation", "Sender", None, "livetvlane", "livetvlane"),
    ("watch assistant lane", "Assistent", None, "watchassistantlane", "watchassistantlane"),
    ("catalogue", "Komödie", "home", "genrelane", "genrelane"),
    ("catalogue", "Oscar® Filme", "home", "genrelane", "genrelane"),
    ("catalogue", "komödie", "home", "catalogue", "catalogue"),
    ("top-10", "Top 10 heute", None, "top-10", "top-10"),
    (None, "Empfehlungen für dich", None, "recoforyoulane", "recoforyoulane"),
    (None, None, None, None, None),
    ("lane2", None, None, "lane2", "lane2"),
]


@pytest.fixture(scope="module")
def lanes(spark):
    rows = [(i, t, n, s) for i, (t, n, s, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "i int, t string, n string, s string")


def test_rules_with_screen(lanes):
    got = dict(lanes.select("i", standardize_lane_type("t", "n", "s")).collect())
    assert [got[i] for i in range(len(CASES))] == [c[3] for c in CASES]


def test_rules_without_screen(lanes):
    got = dict(lanes.select("i", standardize_lane_type("t", "n")).collect())
    assert [got[i] for i in range(len(CASES))] == [c[4] for c in CASES]


def test_with_lane_equals_the_column_function(lanes):
    with_screen = dict(with_lane(lanes, "t", "n", "s").select("i", "lane_type").collect())
    without = dict(with_lane(lanes, "t", "n", out="lane").select("i", "lane").collect())
    assert [with_screen[i] for i in range(len(CASES))] == [c[3] for c in CASES]
    assert [without[i] for i in range(len(CASES))] == [c[4] for c in CASES]
    assert with_lane(lanes, "t", "n", "s").columns == ["i", "t", "n", "s", "lane_type"]


def test_rules_agree_with_reference_sql():
    con = duckdb.connect()
    con.execute("CREATE TABLE l (i INT, t VARCHAR, n VARCHAR, s VARCHAR)")
    con.executemany("INSERT INTO l VALUES (?, ?, ?, ?)", [(i, t, n, s) for i, (t, n, s, _, _) in enumerate(CASES)])
    got = dict(con.execute(f"SELECT i, {lane_case('t', 'n', 's')} FROM l").fetchall())
    assert [got[i] for i in range(len(CASES))] == [c[3] for c in CASES]


def test_valid_lane_names(spark):
    values = ["a_b", "herolane", "a-b", "a1", "", "a b", "abc\n", None, "ÄB"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_valid_lane("v")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_registration_flag_both_directions(spark):
    df = spark.createDataFrame([("JNAA1",), ("JNDE1",), ("jnaa1",), (None,)], "u string")
    forward = [r[0] for r in df.select(registration_flag("u", True)).collect()]
    reverse = [r[0] for r in df.select(registration_flag("u", False)).collect()]
    assert forward == ["yes", "no", "no", "yes"]
    assert reverse == ["no", "yes", "yes", "yes"]


def test_half_up_rounding(spark):
    pairs = [(1, 8), (1, 3), (2, 3), (0, 5), (5, 5), (1, 0), (0, 0), (1, 200), (1, 400), (3, 400)]
    df = spark.createDataFrame(pairs, "c long, n long")
    rows = df.select(rate_pct("c", "n").cast("string"), share_2dp("c", "n")).collect()
    assert [r[0] for r in rows] == ["12.50", "33.33", "66.67", "0.00", "100.00", None, None, "0.50", "0.25", "0.75"]
    assert [r[1] for r in rows] == [0.13, 0.33, 0.67, 0.0, 1.0, None, None, 0.01, 0.0, 0.01]
