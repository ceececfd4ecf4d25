"""Model settings, standard levels and physical constants."""

from __future__ import annotations

# Forecast model domains (degrees): latitude and longitude boxes, edges included.
MODEL_DOMAINS = {
    "HRDPS": (37.5, 68.0, -142.0, -45.0),
    "RDPS": (30.0, 75.0, -155.0, -35.0),
    "GDPS": (-90.0, 90.0, -180.0, 180.0),
}
MODELS = ("HRDPS", "RDPS", "GDPS")

# Sample box half-widths (degrees) around a point, per model.
SAMPLE_BOX_HALF_DEG = {"HRDPS": 0.03, "RDPS": 0.12, "GDPS": 0.18}
DEFAULT_BOX_HALF_DEG = 0.1

# Nominal canvas (pixels) of a point sample.
CANVAS_PX = (50, 50)

# Terrain (geopotential at ground) layer of each model.
TERRAIN_LAYERS = {"HRDPS": "HRDPS.CONTINENTAL_GZ", "RDPS": "RDPS.ETA_GZ", "GDPS": "GDPS.ETA_GZ"}

# The 11 standard isobaric levels (hPa) of a gridded sounding.
STANDARD_LEVELS = (1000, 925, 850, 700, 500, 400, 300, 250, 200, 150, 100)

# Levels offered by default to nearest-level sampling of grid cubes (hPa).
NEAREST_SAMPLING_LEVELS = (1000, 975, 925, 850, 700, 500, 400, 300, 250, 200, 150, 100)

# Chart height labels (hPa).
HEIGHT_TARGET_LEVELS = (1000, 900, 850, 800, 750, 700, 500, 300, 200, 100)

# Wind barb targets (hPa): 150 to 950 every 50.
BARB_TARGET_LEVELS = tuple(range(150, 951, 50))

# Default forecast hours kept from station forecast files.
STATION_FORECAST_HOURS = (0, 6, 12, 18, 24, 36, 48)

# Forecast horizon and step (hours).
WINDOW_H = 48
STEP_H = 3

# Sounding variables sampled at every level, in output order.
LEVEL_VARIABLES = ("TT", "DEPR", "WSPD", "WDIR")
REQUIRED_LAYER_VARIABLES = ("T", "DEPR", "WSPD", "WDIR")
LAYER_VARIABLES = ("T", "DEPR", "WSPD", "WDIR", "GZ")

# Valid request hours.
REQUEST_HOURS = ("00", "06", "12", "18")

# Magnus coefficients and gas constants.
MAGNUS_A = 17.625
MAGNUS_B = 243.04
MAGNUS_E0 = 6.1094
EPSILON = 0.622
RD = 287.05
G0 = 9.80665
KAPPA = 0.2854
CP = 1005.7
LV = 2.501e6
KELVIN = 273.15
KNOT_KMH = 1.852
MS_KMH = 3.6

# Missing-value sentinel: values at or below this are nodata.
NODATA_FLOOR = -1000.0

# Soundings key of forecast soundings.
FORECAST_KEY = ("run_id", "site_id", "model", "init_time", "valid_time")
RUN_KEY = ("run_id", "site_id", "model", "init_time")
