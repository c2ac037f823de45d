"""Explicit schemas of the landed inputs and of the typed tables.

Every read names its schema; nothing is inferred.
"""

from __future__ import annotations

CREDITS = "array<struct<id:string,name:string>>"
PICTURES = "array<struct<url:string,height:bigint,width:bigint>>"
URLS = "struct<spotify:string>"

TRACK_OBJECT = (
    f"struct<artists:{CREDITS},available_markets:array<string>,disc_number:bigint,"
    f"duration_ms:bigint,explicit:boolean,external_urls:{URLS},href:string,id:string,"
    "is_local:boolean,name:string,preview_url:string,track_number:bigint,type:string,uri:string>"
)

AUDIO_FIELDS = (
    "danceability double, energy double, key bigint, loudness double, mode bigint, "
    "speechiness double, acousticness double, instrumentalness double, liveness double, "
    "valence double, tempo double, type string, id string, uri string, track_href string, "
    "analysis_url string, duration_ms bigint, time_signature bigint"
)
AUDIO_OBJECT = "struct<" + ",".join(
    f"{part.split()[0]}:{part.split()[1]}" for part in AUDIO_FIELDS.split(", ")) + ">"

# Landed inputs, one parquet dataset each.
LANDED = {
    "chart_rows": (
        "file_name string, landed_at timestamp, line_number bigint, rank string, uri string, "
        "artist_names string, track_name string, source string, peak_rank string, "
        "previous_rank string, weeks_on_chart string, streams string"
    ),
    "chart_markets": "code string, position bigint",
    "artist_docs": (
        "id string, name string, genres array<string>, popularity bigint, "
        f"followers struct<href:string,total:bigint>, images {PICTURES}, href string, "
        f"type string, uri string, external_urls {URLS}, query_genre string, land_date date, "
        "fetched_at timestamp"
    ),
    "album_docs": (
        f"id string, name string, album_group string, album_type string, artists {CREDITS}, "
        "available_markets array<string>, release_date string, release_date_precision string, "
        f"total_tracks bigint, images {PICTURES}, href string, type string, uri string, "
        f"external_urls {URLS}, listed_for string, land_date date, fetched_at timestamp"
    ),
    "album_lookups": (
        "request_id bigint, albums array<struct<id:string,name:string,"
        f"tracks:struct<total:bigint,items:array<{TRACK_OBJECT}>>>>, land_date date, "
        "fetched_at timestamp"
    ),
    "feature_lookups": (
        f"request_id bigint, lookup string, audio_features array<{AUDIO_OBJECT}>, "
        "land_date date, fetched_at timestamp"
    ),
    "forum_posts": (
        "id string, listing string, position bigint, title string, score bigint, "
        "subreddit string, url string, num_comments bigint, selftext string, created double, "
        "land_date date, fetched_at timestamp"
    ),
    "forum_comments": (
        "comment_id string, post_id string, parent_id string, listing string, body string, "
        "score bigint, created double, land_date date, fetched_at timestamp"
    ),
}
# Later weekly charts have a table of their own.
LANDED["recent_chart_rows"] = LANDED["chart_rows"]

# Typed tables written by the load jobs.
CHART_FIELDS = (
    "rank bigint, track_id string, artist_names string, track_name string, "
    "peak_rank bigint, previous_rank bigint, weeks_on_chart bigint, streams bigint"
)
TABLES = {
    "global_weekly_chart": f"{CHART_FIELDS}, chart_date date",
    "country_weekly_chart": f"{CHART_FIELDS}, country_code string, chart_date date",
    "global_yearly_chart": f"{CHART_FIELDS}, chart_date timestamp_ntz, days_on_chart bigint",
    "artist_data": (
        "external_urls_spotify string, followers_href string, followers_total bigint, "
        f"genres array<string>, href string, id string, images {PICTURES}, name string, "
        "popularity bigint, type string, uri string"
    ),
    "album_data": (
        f"album_group string, album_type string, artists {CREDITS}, "
        "available_markets array<string>, external_urls_spotify string, href string, "
        f"id string, images {PICTURES}, name string, release_date date, "
        "release_date_precision string, total_tracks bigint, type string, uri string"
    ),
    "track_data": (
        f"artists {CREDITS}, album_id string, available_markets array<string>, "
        "disc_number bigint, duration_ms bigint, explicit boolean, "
        "external_urls_spotify string, href string, id string, is_local boolean, "
        "name string, preview_url string, track_number bigint, type string, uri string"
    ),
    "audio_data": AUDIO_FIELDS,
    "global_famous_audio_data": f"{AUDIO_FIELDS}, recorded_at date",
    "reddit_posts_data": (
        "type string, title string, score bigint, id string, subreddit string, url string, "
        "num_comments bigint, body string, created timestamp_ntz"
    ),
    "reddit_comments_data": "type string, post_id string, body string, created timestamp_ntz",
}

# Fields of a chart CSV file as the provider writes it, in file order.
CHART_CSV = (
    "rank string, uri string, artist_names string, track_name string, source string, "
    "peak_rank string, previous_rank string, weeks_on_chart string, streams string"
)


def columns(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order (top level only)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


def typed_columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) of each column of a DDL list of plain types."""
    return [tuple(part.split()) for part in ddl.split(", ")]
