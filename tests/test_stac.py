"""Reading STAC item files into the scene table."""

import json


def test_reads_polygon_and_multipolygon_items(spark, tmp_path):
    from verdant.sources import stac
    # Made-up items for the test: one Polygon footprint, one MultiPolygon footprint.
    ring = [[22.0, 40.0], [23.0, 40.0], [23.0, 41.0], [22.0, 41.0], [22.0, 40.0]]
    items = [
        {"type": "Feature", "id": "A", "collection": "sentinel-2-l2a", "bbox": [22.0, 40.0, 23.0, 41.0],
         "geometry": {"type": "Polygon", "coordinates": [ring]},
         "properties": {"datetime": "2022-02-07T09:23:32.127Z", "eo:cloud_cover": 12.5, "s2:mgrs_tile": "35TAA",
                        "proj:epsg": 32635, "s2:nodata_pixel_percentage": 0.0, "sat:relative_orbit": 7},
         "assets": {"B02": {"href": "b02.tif"}, "datastrip-metadata": {"href": "ds.xml"}}},
        {"type": "Feature", "id": "B", "collection": "sentinel-2-l2a", "bbox": [22.0, 40.0, 23.0, 41.0],
         "geometry": {"type": "MultiPolygon", "coordinates": [[ring], [ring, ring]]},
         "properties": {"datetime": "2022-02-08T09:00:00Z"}, "assets": {}},
    ]
    path = tmp_path / "items.jsonl"
    path.write_text("\n".join(json.dumps(i) for i in items))
    rows = {r.scene_id: r for r in stac.read_items(spark, str(path)).collect()}
    a, b = rows["A"], rows["B"]
    assert a.epsg == 32635 and a.cloud_cover == 12.5 and a.mgrs_tile == "35TAA" and a.relative_orbit == 7
    assert a.acquired_at.isoformat() == "2022-02-07T09:23:32.127000"
    assert [x.key for x in a.assets] == ["B02", "datastrip-metadata"]
    assert len(a.footprint) == 1 and a.footprint[0][1].lon == 23.0
    assert len(b.footprint) == 3 and b.cloud_cover is None
