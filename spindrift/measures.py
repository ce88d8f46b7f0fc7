"""Station data constants: measure names, measure groups and missing-value codes."""

MEASURES = (
    "wdir",
    "wspd",
    "gst",
    "wvht",
    "dpd",
    "apd",
    "mwd",
    "pres",
    "atmp",
    "wtmp",
    "dewp",
    "vis",
    "tide",
)
# Station text files may also include the pressure tendency, which the stored history lacks.
FILE_MEASURES = (*MEASURES, "ptdy")

WIND_MEASURES = ("wspd", "gst")
WAVE_MEASURES = ("wvht", "dpd", "apd", "mwd")
DIRECTIONS = ("wdir", "mwd")

# Input columns of every storm classifier, in feature vector order.
FEATURES = ("wdir", "wspd", "gst", "pres", "atmp")

# Descriptive name for each measure abbreviation.
DESCRIPTIVE_NAMES = {
    "wdir": "wind_direction",
    "wspd": "wind_speed",
    "gst": "peak_gust_speed",
    "wvht": "wave_height",
    "dpd": "dominant_wave_period",
    "apd": "average_wave_period",
    "mwd": "dominant_wave_direction",
    "pres": "sea_level_pressure",
    "atmp": "air_temperature",
    "wtmp": "sea_surface_temperature",
    "dewp": "dewpoint_temperature",
    "vis": "station_visibility",
    "tide": "water_level",
    "ptdy": "pressure_tendency",
}

# The default cleaning rule: 99 and 999 mean "missing" in every measure.
GENERIC_MISSING_CODES = {measure: (99.0, 999.0) for measure in FILE_MEASURES}

# The single missing-value code that stations actually report for each measure.
PER_MEASURE_MISSING_CODES = {
    "wdir": (999.0,),
    "wspd": (99.0,),
    "gst": (99.0,),
    "wvht": (99.0,),
    "dpd": (99.0,),
    "apd": (99.0,),
    "mwd": (999.0,),
    "pres": (9999.0,),
    "atmp": (999.0,),
    "wtmp": (999.0,),
    "dewp": (999.0,),
    "vis": (99.0,),
    "tide": (99.0,),
    "ptdy": (99.0,),
}
