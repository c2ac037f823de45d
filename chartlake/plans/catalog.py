"""Catalog loads: landed artist, album, album-lookup and feature responses to
the artist, album, track and audio tables.

The crawl starts from genre searches, keeps K-pop artists, follows their album
lists, then the tracks of those albums, then the tracks' audio features. Each
level is a semi-join of the landed responses to its parent level, so nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.schemas import TABLES, columns
from chartlake.sources.landed import read_landed

# Genres that make a searched artist a K-pop artist (exact, case-sensitive).
KPOP_GENRES = [
    "k-pop", "k-pop girl group", "k-pop boy group", "k-rap", "korean r&b",
    "korean pop", "korean ost", "korean city pop", "classic k-pop", "korean singer-songwriter",
]


def is_kpop(genres: Column | str = "genres") -> Column:
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.coalesce(F.arrays_overlap(g, F.array(*[F.lit(x) for x in KPOP_GENRES])), F.lit(False))


def latest_date(df: DataFrame, col: str = "land_date") -> Column:
    """The latest value of ``col`` as a scalar subquery (planned, not collected)."""
    return df.select(F.max(col)).scalar()


def kpop_artist_docs(spark: SparkSession, root: str) -> DataFrame:
    """Artist search hits with a K-pop genre, one per artist and crawl date.

    Of several hits of one artist on one date the latest fetched wins, ties to
    the greatest search term.
    """
    docs = read_landed(spark, root, "artist_docs").filter(is_kpop())
    payload = F.struct(*[F.col(c) for c in docs.columns])
    return (docs.groupBy("id", "land_date")
            .agg(F.max_by(payload, F.struct("fetched_at", "query_genre")).alias("d"))
            .select("d.*"))


def shred_artists(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Artist documents to the artist table columns (plus ``extra`` columns kept as they are)."""
    return docs.select(
        F.col("external_urls.spotify").alias("external_urls_spotify"),
        F.col("followers.href").alias("followers_href"),
        F.col("followers.total").alias("followers_total"),
        "genres", "href", "id", "images", "name", "popularity", "type", "uri", *extra)


def artist_data_load(spark: SparkSession, root: str) -> DataFrame:
    """The appended artist table: one row per K-pop artist and crawl date."""
    return shred_artists(kpop_artist_docs(spark, root))


def selected_artist_ids(spark: SparkSession, root: str, crawl: Column) -> DataFrame:
    docs = read_landed(spark, root, "artist_docs")
    return (docs.filter((F.col("land_date") == crawl) & is_kpop())
            .select(F.col("id").alias("listed_for")).distinct())


def release_date(text: Column | str, precision_free: bool = True) -> Column:
    """Typed release date: day, month (first day) or year (1 January); year 0000 is null."""
    t = F.col(text) if isinstance(text, str) else text
    parsed = (F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
              .when(t.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM"))
              .when(t.rlike(r"^[0-9]{4}\z"), F.try_to_date(t, "yyyy")))
    return F.when(F.substring(t, 1, 4) != F.lit("0000"), parsed)


def album_docs_latest(spark: SparkSession, root: str) -> DataFrame:
    """Album documents of the latest crawl listed for a selected artist, one per album."""
    docs = read_landed(spark, root, "album_docs")
    crawl = latest_date(docs)
    kept = (docs.filter(F.col("land_date") == crawl)
            .join(selected_artist_ids(spark, root, crawl), "listed_for", "left_semi"))
    payload = F.struct(*[F.col(c) for c in docs.columns])
    return (kept.groupBy("id")
            .agg(F.max_by(payload, F.struct("fetched_at", "listed_for")).alias("d"))
            .select("d.*"))


def shred_albums(docs: DataFrame) -> DataFrame:
    return docs.select(
        "album_group", "album_type", "artists", "available_markets",
        F.col("external_urls.spotify").alias("external_urls_spotify"),
        "href", "id", "images", "name",
        release_date("release_date").alias("release_date"),
        "release_date_precision", "total_tracks", "type", "uri")


def album_data_load(spark: SparkSession, root: str) -> DataFrame:
    """The album table (full refresh from the latest crawl)."""
    return shred_albums(album_docs_latest(spark, root))


def latest_album_entries(spark: SparkSession, root: str) -> DataFrame:
    """Album entries of the latest lookup crawl with their position in the request.

    Null entries (ids not found) are kept here with ``album`` null.
    """
    lookups = read_landed(spark, root, "album_lookups")
    crawl = latest_date(lookups)
    return (lookups.filter(F.col("land_date") == crawl)
            .select("request_id", "fetched_at", F.posexplode("albums").alias("album_pos", "album")))


def album_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed track of the selected albums, stamped with ``album_id``."""
    albums = (latest_album_entries(spark, root).filter(F.col("album").isNotNull())
              .withColumn("album_id", F.col("album.id")))
    selected = album_data_load(spark, root).select(F.col("id").alias("album_id"))
    return (albums.join(selected, "album_id", "left_semi")
            .select("album_id", "fetched_at", "album_pos",
                    F.posexplode("album.tracks.items").alias("item_pos", "track")))


def track_data_load(spark: SparkSession, root: str) -> DataFrame:
    """The track table: each track once, from its latest and last listed response."""
    tracks = album_tracks(spark, root)
    best = F.max_by(F.struct("album_id", "track"), F.struct("fetched_at", "album_pos", "item_pos"))
    return (tracks.groupBy(F.col("track.id").alias("tid")).agg(best.alias("b"))
            .select(
                F.col("b.track.artists").alias("artists"), F.col("b.album_id").alias("album_id"),
                *[F.col(f"b.track.{c}").alias(c) for c in
                  ["available_markets", "disc_number", "duration_ms", "explicit"]],
                F.col("b.track.external_urls.spotify").alias("external_urls_spotify"),
                *[F.col(f"b.track.{c}").alias(c) for c in
                  ["href", "id", "is_local", "name", "preview_url", "track_number", "type", "uri"]]))


AUDIO_COLUMNS = columns(TABLES["audio_data"])


def feature_entries(lookups: DataFrame) -> DataFrame:
    """Non-null audio-feature entries with their position in the response."""
    return (lookups.select("land_date", "fetched_at",
                           F.posexplode("audio_features").alias("pos", "f"))
            .filter(F.col("f").isNotNull()))


def audio_data_load(spark: SparkSession, root: str) -> DataFrame:
    """The audio table: latest catalog crawl's features of catalog tracks, one per id."""
    lookups = read_landed(spark, root, "feature_lookups").filter(F.col("lookup") == "catalog")
    crawl = latest_date(lookups)
    entries = (feature_entries(lookups.filter(F.col("land_date") == crawl))
               .withColumn("id", F.col("f.id"))
               .join(track_data_load(spark, root).select("id"), "id", "left_semi"))
    return (entries.groupBy("id")
            .agg(F.max_by(F.col("f"), F.struct("fetched_at", "pos")).alias("f"))
            .select(*[F.col(f"f.{c}").alias(c) for c in AUDIO_COLUMNS]))


def primary_artist_id(artists: Column | str = "artists") -> Column:
    """Id of the first credit with double quotes removed; null for no credits."""
    a = F.col(artists) if isinstance(artists, str) else artists
    return F.translate(F.get(a, 0).getField("id"), '"', "")


# DuckDB statements computing the same tables from the landed responses.
_KPOP_LIST = "[" + ", ".join(f"'{g}'" for g in KPOP_GENRES) + "]"
KPOP_ARTIST_DOCS_SQL = f"""
SELECT * FROM artist_docs WHERE list_has_any(genres, {_KPOP_LIST})
QUALIFY row_number() OVER (PARTITION BY id, land_date ORDER BY fetched_at DESC, query_genre DESC) = 1
"""
ARTIST_DATA_SQL = f"""
SELECT external_urls.spotify AS external_urls_spotify, followers.href AS followers_href,
  followers.total AS followers_total, genres, href, id, images, name, popularity, type, uri
FROM ({KPOP_ARTIST_DOCS_SQL})
"""
_RELEASE_DATE_SQL = """
  CASE WHEN substr(release_date, 1, 4) = '0000' THEN NULL
       WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(release_date AS DATE)
       WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}') THEN try_cast(release_date || '-01' AS DATE)
       WHEN regexp_full_match(release_date, '[0-9]{4}') THEN try_cast(release_date || '-01-01' AS DATE) END"""
ALBUM_DATA_SQL = f"""
WITH c AS (SELECT max(land_date) AS d FROM album_docs),
sel AS (SELECT DISTINCT id FROM artist_docs, c WHERE land_date = c.d AND list_has_any(genres, {_KPOP_LIST})),
a AS (SELECT album_docs.* FROM album_docs, c WHERE land_date = c.d AND listed_for IN (SELECT id FROM sel)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listed_for DESC) = 1)
SELECT album_group, album_type, artists, available_markets, external_urls.spotify AS external_urls_spotify,
  href, id, images, name, {_RELEASE_DATE_SQL} AS release_date, release_date_precision, total_tracks, type, uri
FROM a
"""
TRACK_DATA_SQL = f"""
WITH c AS (SELECT max(land_date) AS d FROM album_lookups),
e AS (SELECT request_id, fetched_at, unnest(albums) AS album, unnest(range(len(albums))) AS album_pos
      FROM album_lookups, c WHERE land_date = c.d),
t AS (SELECT fetched_at, album_pos, album.id AS album_id, unnest(album.tracks.items) AS track,
        unnest(range(len(album.tracks.items))) AS item_pos
      FROM e WHERE album IS NOT NULL AND album.id IN (SELECT id FROM ({ALBUM_DATA_SQL}))),
b AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY track.id
        ORDER BY fetched_at DESC, album_pos DESC, item_pos DESC) = 1)
SELECT track.artists AS artists, album_id, track.available_markets AS available_markets,
  track.disc_number AS disc_number, track.duration_ms AS duration_ms, track.explicit AS explicit,
  track.external_urls.spotify AS external_urls_spotify, track.href AS href, track.id AS id,
  track.is_local AS is_local, track.name AS name, track.preview_url AS preview_url,
  track.track_number AS track_number, track.type AS type, track.uri AS uri
FROM b
"""
_AUDIO_SELECT = ", ".join(f"f.{c} AS {c}" for c in AUDIO_COLUMNS)
AUDIO_DATA_SQL = f"""
WITH l AS (SELECT * FROM feature_lookups WHERE lookup = 'catalog'),
c AS (SELECT max(land_date) AS d FROM l),
e AS (SELECT fetched_at, unnest(audio_features) AS f, unnest(range(len(audio_features))) AS pos
      FROM l, c WHERE land_date = c.d),
k AS (SELECT * FROM e WHERE f IS NOT NULL AND f.id IN (SELECT id FROM ({TRACK_DATA_SQL}))
      QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY fetched_at DESC, pos DESC) = 1)
SELECT {_AUDIO_SELECT} FROM k
"""
