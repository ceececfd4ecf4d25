-- The pixel under each tile's centre on the nominal 50 x 50 canvas, clamped to the array, raster nodata rule.
WITH idx AS (
    SELECT tile_id, layer, valid_time, pixels,
           CAST(round_even(((bbox.south + bbox.north) / 2 - bbox.south) / (bbox.north - bbox.south) * 50, 0)
                AS INTEGER) AS row_nominal,
           CAST(round_even(((bbox.west + bbox.east) / 2 - bbox.west) / (bbox.east - bbox.west) * 50, 0)
                AS INTEGER) AS col_nominal
    FROM tiles
), rows AS (
    SELECT *, least(greatest(row_nominal, 0), len(pixels) - 1) AS row_idx FROM idx
), cols AS (
    SELECT *, least(greatest(col_nominal, 0), len(pixels[row_idx + 1]) - 1) AS col_idx FROM rows
)
SELECT tile_id, layer, valid_time, row_idx, col_idx,
       CASE WHEN isnan(pixels[row_idx + 1][col_idx + 1]) OR pixels[row_idx + 1][col_idx + 1] < -1000 THEN NULL
            ELSE pixels[row_idx + 1][col_idx + 1] END AS value
FROM cols
