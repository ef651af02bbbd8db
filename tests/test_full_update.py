"""The periodic run builds on the refresh and loses nothing of it."""

from plotline import jobs

KEY = ["id", "dataset"]


def test_enrichment_keeps_the_refreshed_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    refreshed = jobs.refresh_properties(spark, folder).toPandas().set_index(KEY)
    updated = jobs.full_update(spark, folder).toPandas().set_index(KEY)
    assert sorted(updated.index) == sorted(refreshed.index)
    assert list(updated.columns) == list(refreshed.columns)
    refreshed = refreshed.loc[updated.index]
    assert (updated["territory_key"].fillna("") == refreshed["territory_key"].fillna("")).all()
    # Coordinates are only added.
    assert updated.loc[refreshed["lat"].notna(), "lat"].equals(refreshed["lat"].dropna())
    assert updated["lat"].notna().sum() >= refreshed["lat"].notna().sum()
    fresh = jobs.count_within_radius(spark, folder)
    assert fresh.count() > 0
