"""Column expressions for football scoring, season labels and results site URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.domain import STATS_URL


def match_points(score: Column, score_against: Column) -> Column:
    """Return 3 for a win, 1 for a draw, and 0 for a loss or a null score."""
    return F.when(score > score_against, 3).when(score == score_against, 1).otherwise(0)


def finish_class(rank: Column, top: int = 5, bottom: int = 18) -> Column:
    """Return 0 if `rank <= top`, 2 if `rank >= bottom`, and 1 in between."""
    return F.when(rank <= top, 0).when(rank < bottom, 1).when(rank >= bottom, 2)


def rank_rating(rank: Column, top: int = 2000, step: int = 25) -> Column:
    """Return an initial rating: `top` for last season's champion, minus `step` per rank below."""
    return top - step * (rank - 1)


def start_year(season: Column) -> Column:
    """Extract the start year of a season, e.g. 2023 from `2023/24`, or null if malformed."""
    return F.regexp_extract(season, r"\A([0-9]{4})/[0-9]{2}\z", 1).try_cast("int")


def season_label(year: Column) -> Column:
    """Format a start year as a season label, e.g. 2023 as `2023/24`."""
    return F.when(
        year.isNotNull(), F.format_string("%04d/%02d", year, (year + 1) % 100)
    )


def next_season(season: Column) -> Column:
    """Return the next season's label, e.g. `2024/25` for `2023/24`."""
    return season_label(start_year(season) + 1)


def match_id_in_link(link: Column) -> Column:
    """Extract the match id from a link's third-to-last `/` segment, or null if there is none."""
    return F.try_element_at(F.split(link, "/"), F.lit(-3))


def stats_url(match_id: Column, template: str = STATS_URL) -> Column:
    """Build the URL of a match's statistics page."""
    prefix, suffix = template.split("%s")
    return F.concat(F.lit(prefix), match_id, F.lit(suffix))


def match_id_in_stats_url(url: Column, template: str = STATS_URL) -> Column:
    """Extract the match id from a URL built by `stats_url`, or null for any other URL."""
    prefix, suffix = template.split("%s")
    pattern = rf"\A\Q{prefix}\E([^/]*)\Q{suffix}\E\z"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))
