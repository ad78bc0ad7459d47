"""Column names, vocabularies and fixed lookup values of the regional electricity data.

Everything here is plain data: the operators import these lists instead of repeating
column names, so a new source or region is a one-line change.
"""

from __future__ import annotations

# The six production sources, in the order the publisher lists them.
SOURCES = ("thermal", "nuclear", "wind", "solar", "hydro", "bio")

# The four renewable sources.
RENEWABLES = ("solar", "hydro", "bio", "wind")

# Sources plus pumping and physical exchanges: the eight flows.
FLOWS = SOURCES + ("pumping", "exchanges")

# Consumption plus the eight flows: the nine measures of a reading, in staging order.
MEASURES = ("consumption", "thermal", "nuclear", "solar", "hydro", "pumping", "bio", "wind", "exchanges")

COVERAGE_COLUMNS = tuple(f"coverage_{s}" for s in SOURCES)
LOAD_FACTOR_COLUMNS = tuple(f"load_factor_{s}" for s in SOURCES)
RATIO_COLUMNS = COVERAGE_COLUMNS + LOAD_FACTOR_COLUMNS

# Publisher columns of the history file that the warehouse never uses.
HISTORY_DROPPED_COLUMNS = (
    "column_30",
    "reading_date",
    "reading_hour",
    "battery_charge",
    "battery_discharge",
    "wind_onshore",
    "wind_offshore",
)

# Wind text values that mean "no figure" in the history file.
WIND_SENTINELS = ("ND", "-")

# The twelve mainland region labels, exactly as published, with the column name used for
# each one in the daily pivot.
MAINLAND_REGIONS = (
    ("Auvergne-Rhône-Alpes", "auvergne_rhone_alpes"),
    ("Bourgogne-Franche-Comté", "bourgogne_franche_comte"),
    ("Bretagne", "bretagne"),
    ("Centre-Val de Loire", "centre_val_de_loire"),
    ("Grand Est", "grand_est"),
    ("Hauts-de-France", "hauts_de_france"),
    ("Île-de-France", "ile_de_france"),
    ("Normandie", "normandie"),
    ("Nouvelle-Aquitaine", "nouvelle_aquitaine"),
    ("Occitanie", "occitanie"),
    ("Pays de la Loire", "pays_de_la_loire"),
    ("Provence-Alpes-Côte d'Azur", "provence_alpes_cote_d_azur"),
)

# Groups of regions ("zones") used by the cubes and the geography dimension. Labels are
# matched exactly; anything else, including NULL, falls into DEFAULT_ZONE.
ZONES = (
    ("IdF", ("Île-de-France",)),
    ("NE", ("Hauts-de-France", "Grand Est", "Bourgogne-Franche-Comté")),
    ("NO", ("Bretagne", "Normandie", "Pays de la Loire", "Centre-Val de Loire")),
    ("SO", ("Nouvelle-Aquitaine", "Occitanie")),
    ("SE", ("Auvergne-Rhône-Alpes", "Provence-Alpes-Côte d'Azur")),
)
DEFAULT_ZONE = "Autre"

COUNTRY = "France"

# Seasons by calendar month, January first.
SEASON_BY_MONTH = (
    "Hiver", "Hiver", "Printemps", "Printemps", "Printemps", "Été",
    "Été", "Été", "Automne", "Automne", "Automne", "Hiver",
)

# French month names, January first.
FRENCH_MONTH_NAMES = (
    "Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
    "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre",
)

# Comfort bands of a daily mean temperature in °C: (label, lower bound, lower bound
# inclusive, upper bound, upper bound inclusive). None means unbounded.
TEMPERATURE_BANDS = (
    ("Glacial", None, False, 0.0, False),
    ("Froid", 0.0, True, 8.0, False),
    ("Modéré", 8.0, True, 17.0, False),
    ("Idéal", 17.0, True, 25.0, True),
    ("Chaud", 25.0, False, 33.0, False),
    ("Extrême", 33.0, True, None, False),
)

# Data status of a published region-day, and its precedence: a higher number wins.
STATUS_PRIORITY = (("definitive", 3), ("consolidee", 2), ("temps_reel", 1))
LIVE_STATUS = "temps_reel"
HISTORY_STATUS = "definitive"
ACCEPTED_STATUSES = tuple(s for s, _ in STATUS_PRIORITY)

# Raw input columns each reader requires, with the Spark type each is brought to.
HISTORY_COLUMNS = (
    ("region_code", "string"),
    ("region", "string"),
    ("nature", "string"),
    ("ts", "timestamp_ntz"),
    ("consumption", "bigint"),
    ("thermal", "bigint"),
    ("nuclear", "bigint"),
    ("solar", "bigint"),
    ("hydro", "bigint"),
    ("pumping", "bigint"),
    ("bio", "bigint"),
    ("wind", "string"),
    ("exchanges", "bigint"),
) + tuple((c, "double") for c in RATIO_COLUMNS)

LIVE_COLUMNS = (
    ("snapshot_id", "bigint"),
    ("published_at", "timestamp"),
    ("ts", "timestamp_ntz"),
    ("region_code", "string"),
    ("region", "string"),
    ("nature", "string"),
    ("consumption", "bigint"),
    ("thermal", "bigint"),
    ("nuclear", "bigint"),
    ("wind", "bigint"),
    ("solar", "bigint"),
    ("hydro", "bigint"),
    ("pumping", "string"),
    ("bio", "bigint"),
    ("exchanges", "bigint"),
) + tuple((c, "double") for c in RATIO_COLUMNS)

WEATHER_COLUMNS = (
    ("id", "string"),
    ("date", "date"),
    ("region_code", "bigint"),
    ("region", "string"),
    ("tmin", "double"),
    ("tmax", "double"),
    ("tmean", "double"),
)

REVISION_COLUMNS = (
    ("revision_id", "bigint"),
    ("day", "date"),
    ("region_code", "string"),
    ("region", "string"),
    ("status", "string"),
    ("consumption", "bigint"),
    ("thermal", "bigint"),
    ("nuclear", "bigint"),
    ("wind", "bigint"),
    ("solar", "bigint"),
    ("hydro", "bigint"),
    ("pumping", "bigint"),
    ("bio", "bigint"),
    ("exchanges", "bigint"),
    ("updated_at", "timestamp"),
)

# File names of the raw inputs inside a data folder.
HISTORY_TABLE = "power_history"
LIVE_TABLE = "power_live"
WEATHER_TABLE = "daily_weather"
REVISIONS_TABLE = "day_revisions"
