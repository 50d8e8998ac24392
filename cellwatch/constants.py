"""Domain constants.  Operators take them as parameter defaults."""

# Equipment types that carry radio cells; tickets on any other type are dropped.
RADIO_EQUIPMENT_TYPES = ("BTS", "ENODEB", "NODEB", "WBTS")

# Degraded-KPI names that mark a ticket as an availability ticket (exact, case-sensitive).
AVAILABILITY_KPIS = (
    "TCH_Availability(Nokia_SEG)",
    "TCH_Availability(HU_Cell)",
    "TCH_Availability(Eric_Cell)",
    "Cell_Availability_including_blocked_by_user_state(Nokia_UCell)",
    "Cell_Availability_Rate_Include_Blocking(UCell_Eric)",
    "Radio_Network_Availability_Ratio(Hu_Cell)",
    "cell_availability_include_manual_blocking(Nokia_LTE_CELL_NO_NULL)",
    "Cell_Availability_Rate_Include_Blocking(Cell_EricLTE_NO_NULL)",
    "Cell_Availability_Rate_include_Blocking(Cell_Hu_NO_NULL)",
)

AVAILABILITY_TICKET = "Avail_TT"
KPI_TICKET = "KPI_TT"

# Cell code given to tickets whose equipment index has no cell token.
UNKNOWN_CELL = "XX"
# Bearing drawn for KPI tickets whose sector has no azimuth.
UNKNOWN_AZIMUTH = -1.0

# Text values that mean "missing" in ticket exports and free-text columns.
MISSING_TOKENS = ("NA", "N/A", "")

# Columns of the hourly KPI export that identify a row; every other column is a measure.
KPI_ID_COLUMNS = ("src_row", "ts", "cell", "bsc", "region", "province", "lac", "cid")

# Mean Earth radius, in km, of the sphere used for all distances and sector wedges.
EARTH_RADIUS_KM = 6378.1
# Antenna beam width in degrees and the number of arc points of a sector wedge.
BEAM_WIDTH_DEG = 60.0
ARC_POINTS = 5

# KPI history windows offered to users, in days of 24 hourly rows.
TREND_DAY_CHOICES = (1, 2, 3, 7, 14, 21)
ROWS_PER_DAY = 24

# Map layer names.
LAYER_SITES = "Sites"
LAYER_AVAILABILITY = "Availability"
LAYER_KPI = "KPI Issue"

# Column order of the raw ticket table and of the enriched ticket table.
TICKET_COLUMNS = (
    "ticket_id", "reported", "equipment_type", "equipment_index", "degraded_kpi",
    "root_cause", "alarm_count", "status", "severity", "cleared", "description",
    "extracted",
)
ENRICHED_COLUMNS = TICKET_COLUMNS + (
    "issue_type", "site", "cell", "province", "latitude", "longitude", "sector",
    "azimuth", "ta", "coverage",
)

# Header of the CSV ticket exports, in field order, and our column names for it.
EXPORT_HEADER = (
    "PROM_NUMBER", "REPORTED", "EQUP_EQUT_ABBREVIATION", "EQUP_INDEX", "DEGRADED_KPI",
    "ROOT_CAUSE", "ALARM_COUNT", "STATUS", "SEVERITY", "CLEARED", "DESCRIPTION",
)
EXPORT_COLUMNS = TICKET_COLUMNS[:11]
# Time pattern of REPORTED and CLEARED in the exports, e.g. 3/7/2024 9:05.
EXPORT_TIME_PATTERN = "M/d/yyyy H:mm"
