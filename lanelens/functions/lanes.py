"""Lane standardization: map the raw lane fields the apps send to one lane name.

Impressions carry ``(list_type, list_name, screen_name)`` and clicks carry
``(lane_type, lane_label, screen_name)``.  Both go through the same ordered
rule list so that an impression and a click in the same lane meet in a join.

Everything here returns a Spark ``Column`` built from ``when`` chains, so the
mapping runs inside whole-stage code generation next to the Parquet scan; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanelens.functions.columns import as_column

# Catalogue lane titles that mark a genre lane (matched exactly, in the order
# the lane catalogue lists them; repeats of the catalogue removed).
GENRE_TITLES: tuple[str, ...] = (
    "Krimi", "Kids", "Action", "Thriller", "Packende Historienfilme", "Sci-Fi & Fantasy", "US-Serien-Hits",
    "Anime", "Neue Filme auf Joyn", "Europäische Filme und Serien", "Drama", "Harter Horror ab 18",
    "Schauerliche Geschichten", "Crime", "Die beliebtesten Filme", "Filmklassiker", "Serien zum Bingen",
    "Action & Abenteuer", "Komödie", "US-Crime Serien", "Doku & Reportage", "Horror", "Comedy", "Ganz großes Kino",
    "TV Shows", "Total romantisch", "Romantik", "Kunterbunte Filme für Kids", "Reality TV",
    "Lust und Leidenschaft", "Killer in Serie",
    "Großes Kino fürs Osterfest", "Bildgewaltige Sci-Fi-Action", "Feuer frei für Action!", "Romantische Komödien",
    "Valentinstag: Love is in the Air", "Blutiger Horror ab 18", "Go East: Asia Kino",
    "Sportfilme, Shows und Dokus streamen", "Doku", "Im TV verpasst?", "Die besten Filme aus dem Pay-TV",
    "Starke Frauen in Serie", "Reality-TV", "Kochen leicht gemacht",
    "Anti-Valentinstag: Schlachten statt Schmachten", "Originals & Exclusives", "Geheimtipps: Ungewöhnlich gut",
    "Glück auf vier Pfoten", "Die beliebtesten Serien & Shows", "Ran an Haus und Garten", "Oscar® Filme",
    "Schlachten statt Schmachten", "Spektakulärer Wassersport", "Bewegende Biografien",
    "Vor TV schon jetzt bei PLUS+", "Alles rund ums Kochen", "Geistreiches", "Bock auf Bingen?", "Zombies!",
    "Wenn Liebe schmerzt", "Starke Frauen", "Hunde richtig verstehen", "Top-Serien aus dem Pay TV",
    "Packende Mountainbike Dokus", "Feuer frei", "Zeit für Zombies", "Spektakulärer Wintersport",
    "Abenteuer in ferne Welten", "Oscar® Filme auf Joyn", "Umbauen & Einrichten", "Geistreiche Unterhaltung",
    "Aus Alt mach Neu", "Tierisch interessant", "Echt gruselig: True Crime", "Vor TV jetzt schon bei PLUS+",
    "TV-Shows", "Lach dich untot", "Exklusive Serien", "Feel-Good-Filme",
    "Starke Frauen am Weltfrauentag", "Kunterbunte Animation", "Comedy aus Deutschland",
)

# The personalised lanes whose recommendations the precision metrics score.
PERSONALISED_LANES: tuple[str, ...] = (
    "recoforyoulane",
    "becauseyouwatchedlane",
    "becauseyouwatchedlanediscovery",
)

# A standardized lane name the dashboard keeps: ASCII letters and underscores only
# (``\z`` so that a trailing line break does not slip through, as ``$`` would allow).
VALID_LANE_PATTERN = r"^[a-zA-Z_]+\z"


def lane_rules(t, n, t_low, n_low, s_low) -> list[tuple]:
    """The ordered rules, as (condition, lane), over raw type and name and the lower-case forms of type, name and screen.

    Conditions are built with ``like``, ``isin``, ``==``, ``&`` and ``|`` of what is given: columns, or anything else that has them.
    """
    search = t.like("%search%") | n_low.like("search%")
    if s_low is not None:
        search = search | ((t_low == "catalogue") & (s_low == "search"))
    return [
        (n_low.like("weil du%gesehen hast"), "becauseyouwatchedlane"),
        (n_low.like("entdecke%"), "becauseyouwatchedlanediscovery"),
        (t_low.like("%big_teaser%") | t_low.like("%bigteaserlane%"), "bigteaserlane"),
        ((t == "seasonlane") & (n == "trailers"), "trailerandclipslane"),
        (t == "trailer & clips", "trailerandclipslane"),
        ((t == "extras") & (n == "NaN"), "trailerandclipslane"),
        (n_low.like("%highlights%"), "highlightslane"),
        (t == "bookmark", "bookmarklane"),
        (t.isin("channel", "mediatek"), "channellane"),
        (search, "searchresult"),
        (t.isin("episode", "season", "folgen"), "seasonlane"),
        (t_low.isin("morelikethis", "recommend", "mlt") | n_low.isin("ähnliche videos", "recommendation"),
         "morelikethis"),
        ((t == "recoforyoulane") | (n_low == "empfehlungen für dich") | (t_low == "rfy"), "recoforyoulane"),
        ((t == "live") | t.like("%livelane%") | (n == "Live-TV"), "livelane"),
        ((n == "Beliebt auf Joyn") & (t == "standard"), "popularonjoynlane"),
        (t == "standard", "standardlane"),
        (t == "resume", "resumelane"),
        (t.isin("hero lane", "hero", "HeroLane"), "herolane"),
        (t == "featured", "featuredlane"),
        ((t == "grid") & (n == "Neue Filme"), "filmegrid"),
        (t.isin("compilation", "grıd"), "grid"),
        (t.isin("-1", "", "list"), "undefined"),
        (t.isin("detailhero", "detailHero"), "detailhero"),
        (t == "navigation", "livetvlane"),
        (t == "watch assistant lane", "watchassistantlane"),
        (n.isin(*GENRE_TITLES) & (t == "catalogue"), "genrelane"),
    ]


def _first_match(t: Column, *others: Column | None) -> Column:
    """The lane of the first rule that holds, else the raw type."""
    out = F
    for condition, lane in lane_rules(t, *others):
        out = out.when(condition, F.lit(lane))
    return out.otherwise(t)


def standardize_lane_type(raw_type, raw_name, screen=None) -> Column:
    """Standardized lane of a raw (type, name[, screen]) triple; first matching rule wins.

    ``LIKE`` tests are case-sensitive and ``ILIKE`` tests are not (they compare
    lower-case forms), as in SQL; a test on a null value is not a match.  When
    no rule matches, the raw type is returned unchanged (a null type stays
    null).  Without ``screen`` the search rule's catalogue-on-search-screen
    branch cannot fire.  For a DataFrame of events prefer :func:`with_lane`,
    which lower-cases each field once per row.
    """
    t, n = as_column(raw_type), as_column(raw_name)
    s = as_column(screen) if screen is not None else None
    return _first_match(t, n, F.lower(t), F.lower(n), F.lower(s) if s is not None else None)


def with_lane(df: DataFrame, raw_type: str, raw_name: str, screen: str | None = None,
              out: str = "lane_type") -> DataFrame:
    """``df`` with the standardized lane as column ``out`` (the raw columns are kept).

    The lower-case forms of the fields are computed once per row in their own
    projection (the optimizer keeps a non-trivial expression that is used
    many times in a separate step), so the rules compare ready strings
    instead of lower-casing the same text in every rule they test.
    """
    lowered = {"_lane_t_low": F.lower(F.col(raw_type)), "_lane_n_low": F.lower(F.col(raw_name))}
    if screen is not None:
        lowered["_lane_s_low"] = F.lower(F.col(screen))
    lane = _first_match(F.col(raw_type), F.col(raw_name), F.col("_lane_t_low"), F.col("_lane_n_low"),
                        F.col("_lane_s_low") if screen is not None else None)
    return df.withColumns(lowered).withColumn(out, lane).drop(*lowered)


def is_valid_lane(lane) -> Column:
    """True when the lane name is non-null and made only of ASCII letters and underscores."""
    c = as_column(lane)
    return F.coalesce(c.rlike(VALID_LANE_PATTERN), F.lit(False))
