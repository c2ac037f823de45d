import itertools
import math

from pyspark.sql import functions as F

from chartlake.functions.audio import AUDIO_8
from chartlake.plans import enrichment, learning, similarity
from chartlake.plans.catalog import album_data_load, audio_data_load, track_data_load


def test_similar_tracks_are_exact(spark, sf):
    vecs = {r["track_id"]: [r[c] for c in AUDIO_8] for r in similarity.audio_vectors(spark, sf).collect()}
    got = {}
    for r in similarity.similar_tracks_by_audio(spark, sf).collect():
        got.setdefault(r["track_id"], []).append((r["position"], r["neighbor_id"], r["distance"]))
    assert set(got) == set(vecs)
    for q, v in vecs.items():
        want = sorted(((math.dist(v, w), o) for o, w in vecs.items() if o != q), key=lambda x: (x[0], x[1].encode()))[:5]
        rows = sorted(got[q])
        assert [p for p, _, _ in rows] == list(range(1, len(want) + 1))
        assert [n for _, n, _ in rows] == [o for _, o in want]
        assert all(abs(d - wd) < 1e-9 for (_, _, d), (wd, _) in zip(rows, want))



def test_near_duplicates_recall_and_precision(spark, sf):
    sets = {r["id"]: set(r["shingles"]) for r in similarity.shingle_sets(
        spark.read.parquet(f"{sf}/forum_posts.parquet").groupBy("id")
        .agg(F.max_by("selftext", F.struct("fetched_at", F.length("selftext"))).alias("text"))).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    got = {(r["post_a"], r["post_b"]): r["jaccard"] for r in similarity.near_duplicate_posts(spark, sf).collect()}
    assert all(j >= 0.8 for j in got.values())
    assert all(abs(got[p] - want[p]) < 1e-12 for p in got)
    assert len(set(got) & set(want)) >= 0.9 * len(want)


def test_clusters_assign_nearest_centre(spark, sf):
    tracks = learning.audio_feature_clusters(spark, sf).collect()
    assert sorted(r["track_id"] for r in tracks) == sorted(r["id"] for r in track_data_load(spark, sf).collect())
    assert all((r["cluster"] is None) == any(r[c] is None for c in AUDIO_8) for r in tracks)
    rows = [r for r in tracks if r["cluster"] is not None]
    by = {}
    for r in rows:
        by.setdefault(r["cluster"], []).append([r[c] for c in AUDIO_8])
    centres = {c: [sum(col) / len(v) for col in zip(*v)] for c, v in by.items()}
    moved = sum(1 for r in rows if min(centres, key=lambda c: math.dist(centres[c], [r[x] for x in AUDIO_8])) != r["cluster"])
    assert moved <= 0.02 * len(rows)


def test_classifier_learns_a_separable_rule(spark):
    import random
    rnd = random.Random(3)
    # Made-up tracks: hits are the energetic, danceable ones.
    data = []
    for i in range(400):
        v = [rnd.random() for _ in AUDIO_8]
        data.append((f"t{i}", *v, 1.0 if v[1] + v[2] > 1.0 else 0.0))
    df = spark.createDataFrame(data, "track_id string, " + ", ".join(f"{c} double" for c in AUDIO_8) + ", label double")
    train, test = df.filter(F.col("track_id") < "t3"), df.filter(F.col("track_id") >= "t3")
    scored = learning.train_and_score(train.unionByName(test.withColumn("label", F.lit(0.0)).limit(0)))
    assert scored.count() == train.count()
    model_rows = learning.train_and_score(df).filter(F.col("track_id") >= "t3").collect()
    accuracy = sum((r["score"] >= 0.5) == (r["label"] == 1.0) for r in model_rows) / len(model_rows)
    assert accuracy >= 0.9


def test_classifier_scores_every_catalog_track(spark, sf):
    scored = learning.hit_audio_classifier(spark, sf).collect()
    assert sorted(r["track_id"] for r in scored) == sorted(r["id"] for r in track_data_load(spark, sf).collect())
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_batched_lookup_respects_sizes(spark, sf):
    out = enrichment.feature_enrichment_lookup(spark, sf).collect()
    tracks = {r["id"] for r in track_data_load(spark, sf).collect()}
    got = [r for r in out if r["kind"] == "track"]
    assert {r["id"] for r in got} == tracks and len(got) == len(tracks)
    assert all(r["request_size"] <= 100 for r in got)
    assert all(r["request_size"] <= 20 for r in out if r["kind"] == "album")


def test_lookup_answers_with_landed_fields(spark, sf):
    out = enrichment.feature_enrichment_lookup(spark, sf).collect()
    features = {r["id"]: r for r in audio_data_load(spark, sf).collect()}
    albums = {r["id"]: r for r in album_data_load(spark, sf).collect()}
    assert features and albums and len(out) == len({(r["kind"], r["id"]) for r in out})
    assert all(r["features"] == features.get(r["id"]) and r["album"] is None for r in out if r["kind"] == "track")
    assert all(r["album"] == albums[r["id"]] and r["features"] is None for r in out if r["kind"] == "album")
