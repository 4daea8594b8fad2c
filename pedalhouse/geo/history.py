"""Station location history derived from feed snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    get,
    lead,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from pedalhouse.functions.times import day_number, hour_start
from pedalhouse.models.staging import TRIP_ENDS, get_station_locations
from pedalhouse.operators.copies import last_per_key
from pedalhouse.operators.sequences import with_position
from pedalhouse.session import balance_scans_by_bytes
from pedalhouse.sources.feed import SNAPSHOT_ORDER, get_usable_snapshots
from pedalhouse.storage import materialize


def extract_station_locations(feed: DataFrame) -> DataFrame:
    """Return each usable snapshot with ``places``, a map from station to longitude and latitude.

    Duplicate entries for a station are resolved by keeping the lowest complete coordinate pair.
    ``feed`` may be a streaming DataFrame.
    """
    with_coordinates = F.filter(
        "stations",
        lambda entry: entry["longitude"].isNotNull() & entry["latitude"].isNotNull(),
    )
    deduplicated = F.filter(
        "located",
        lambda entry, index: ~entry["station"].eqNullSafe(
            get("located", index - 1)["station"]
        ),
    )
    map_entries = transform(
        deduplicated,
        lambda entry: struct(entry["station"], entry.dropFields("station")),
    )
    return (
        get_usable_snapshots(feed)
        .withColumn("located", sort_array(with_coordinates))
        .select(
            "snapshot_id", "fetched_at", map_from_entries(map_entries).alias("places")
        )
    )


def materialize_station_locations(feed: DataFrame) -> DataFrame:
    """Materialize ``extract_station_locations``: parsing is costly and consumers read it twice."""
    with balance_scans_by_bytes(feed.sparkSession):
        return materialize(extract_station_locations(feed), "snapshots")


def detect_location_changes(snapshots: DataFrame) -> DataFrame:
    """Detect stations ``added``, ``moved`` or ``removed`` between consecutive snapshots.

    ``position`` is the 1-based snapshot index. The maps are diffed before exploding, so unchanged
    stations (nearly all of them) never become rows.
    """
    numbered = with_position(
        snapshots, hour_start("fetched_at"), SNAPSHOT_ORDER, "position"
    )
    lagged = numbered.select(
        (col("position") + 1).alias("position"), col("places").alias("places_before")
    )

    def classify_change(_: Column, previous: Column, current: Column) -> Column:
        change_type = (
            when(previous.isNull(), "added")
            .when(current.isNull(), "removed")
            .when(previous != current, "moved")
        )
        return struct(change_type.alias("change"), current.alias("place"))

    diffs = map_zip_with(
        coalesce("places_before", create_map()), "places", classify_change
    )
    changes = map_filter(diffs, lambda _, diff: diff["change"].isNotNull())
    snapshot_cols = ("position", "snapshot_id", "fetched_at")
    # Force a sort-merge join: near-identical snapshots compress so well that their size on disk
    # would trigger an oversized broadcast.
    return (
        numbered.join(lagged.hint("merge"), "position", "left")
        .select(*snapshot_cols, explode(changes).alias("station", "outcome"))
        .select(*snapshot_cols, "station", "outcome.change", "outcome.place.*")
    )


def build_location_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, one per station and run of consecutive snapshots at one location."""
    station_window = Window.partitionBy("station").orderBy("position")
    end_position_exclusive = snapshots.agg(count("*") + 1).scalar()
    intervals = detect_location_changes(snapshots).withColumns(
        {
            "valid_to": lead("fetched_at").over(station_window),
            "next_position": lead("position").over(station_window),
        }
    )
    return intervals.filter(col("change") != "removed").select(
        "station",
        row_number().over(station_window).alias("version"),
        "longitude",
        "latitude",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        (coalesce("next_position", end_position_exclusive) - col("position")).alias(
            "n_snapshots"
        ),
    )


def merge_locations(stations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert the latest locations: one row per station, with ``last_seen_at`` and ``action``.

    Stations are never deleted. Snapshots older than a station's ``last_seen_at`` do not update it.
    """
    if "last_seen_at" not in stations.columns:
        stations = stations.withColumn("last_seen_at", lit(None).cast("timestamp_ntz"))
    state = struct(struct("longitude", "latitude").alias("place"), "last_seen_at")
    existing = (
        stations.dropna(subset="station")
        .groupBy("station")
        .agg(F.max("last_seen_at").alias("last_seen_at"))
        .join(get_station_locations(stations), "station", "left")
        .select("station", state.alias("old"))
    )
    observations = snapshots.select(
        *SNAPSHOT_ORDER, explode("places").alias("station", "place")
    )
    latest = last_per_key(observations, ["station"], SNAPSHOT_ORDER).select(
        "station", struct("place", col("fetched_at").alias("last_seen_at")).alias("new")
    )

    old, new = col("old"), col("new")
    current = when(
        new.isNull() | (new["last_seen_at"] < old["last_seen_at"]), old
    ).otherwise(new)
    action = (
        when(old.isNull(), "inserted")
        .when(col("current.place") == old["place"], "kept")
        .otherwise("updated")
    )
    return (
        existing.join(latest, "station", "full")
        .withColumn("current", current)
        .select(
            "station", "current.place.*", "current.last_seen_at", action.alias("action")
        )
    )


def geocode_as_of(
    trips: DataFrame, snapshots: DataFrame, bin_days: int = 7
) -> DataFrame:
    """Geocode both trip endpoints with an as-of join to the last reported station location.

    Each validity interval is exploded into the ``bin_days``-day bins it overlaps, so a trip is only
    compared with intervals for the same station and bin. Timestamps after the last snapshot are
    clamped to its bin, which limits how many bins an open-ended interval spans.
    """

    def to_time_bin(time_col: str) -> Column:
        return floor(day_number(time_col) / bin_days)

    last_bin = lit(snapshots.agg(F.max(to_time_bin("fetched_at"))).first()[0]).cast(
        "long"
    )
    station_window = Window.partitionBy("station").orderBy("position")
    bins = sequence(to_time_bin("fetched_at"), coalesce(to_time_bin("until"), last_bin))
    intervals = materialize(
        detect_location_changes(snapshots)
        .filter(col("change") != "removed")
        .withColumn("until", lead("fetched_at").over(station_window))
        .withColumn("cell", explode(bins))
        .select("station", "cell", "fetched_at", "until", "longitude", "latitude"),
        "stays",
    )

    for endpoint, time_col in zip(
        TRIP_ENDS, ("departed_at", "returned_at"), strict=True
    ):
        join_conditions = [
            col("station") == col(f"{endpoint}_station"),
            col("cell") == least(to_time_bin(time_col), last_bin),
            col("fetched_at") <= col(time_col),
            col("until").isNull() | (col(time_col) < col("until")),
        ]
        trips = trips.join(intervals, join_conditions, "left").select(
            *trips.columns,
            col("longitude").alias(f"{endpoint}_longitude"),
            col("latitude").alias(f"{endpoint}_latitude"),
        )
    return trips
