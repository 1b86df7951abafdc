"""Column names, labels and stream schemas shared by all jobs."""

# Default origin for outflow reports; callers can override it.
DEFAULT_ORIGIN_NAME = "brazil"
DEFAULT_ORIGIN_CODE = "bra"

# Stock sheet layout: seven identifier columns, then one block of year columns per measure.
SHEET_ID_COLUMNS = (
    "source_index",
    "destination",
    "coverage",
    "data_type",
    "destination_code",
    "origin",
    "origin_code",
)
MEASURES = ("total", "male", "female")
SNAPSHOT_YEARS = (1990, 1995, 2000, 2005, 2010, 2015, 2020, 2024)

PLACE_COLUMNS = ("destination", "destination_code", "origin", "origin_code")
SUMMARY_COLUMNS = (*PLACE_COLUMNS, "year", *MEASURES)
STOCK_COLUMNS = (*PLACE_COLUMNS, "coverage", "data_type", "year", *MEASURES)

# A corridor is an origin-destination pair; a figure is the published record for a corridor-year.
CORRIDOR_KEY = ("origin_code", "destination_code")
FIGURE_KEY = (*CORRIDOR_KEY, "year")

# Maps raw census column names to their staging-layer names.
CENSUS_COLUMN_MAPPING = {
    "country": "destination_country",
    "coub": "origin_country_code",
    "fborn": "birth_country_code",
    "edu_lfs": "education_level",
    "edu_cen": "education_detail",
    "age_lfs": "age_group",
    "age_cen": "age_detail",
    "nat": "nationality_code",
    "number": "total_migrants",
    "reg_oecd": "oecd_region",
    "reg_regions": "region",
    "sex": "sex",
    "dos_lfs": "demo_lfs",
    "dos_cen": "demo_cen",
    "lfs_lfs": "labor_force_status",
    "occupation": "occupation",
    "sector": "sector",
    "field_edu": "field_of_education",
    "national": "national_flag",
    "nationality": "nationality",
    "age": "age",
    "edu_detailed": "education_detailed",
    "birth": "birth_place",
    "oecd": "oecd_indicator",
    "oecdb": "oecd_secondary",
    "source": "source",
    "regionb": "region_b",
    "recent": "recent_migrant",
    "lfs": "lfs_code",
    "occ_08": "occ_08",
    "occ_1d": "occ_1d",
    "occ_other": "occ_other",
    "occ_88": "occ_88",
    "skill_occ": "skill_occupation",
    "overqualified": "overqualified",
}
CENSUS_COLUMNS = tuple(CENSUS_COLUMN_MAPPING)
LINEAGE_COLUMNS = ("data_period", "source_file")

# Maps lowercase census education levels to the groups used in reports and models.
HIGH_EDUCATION = "high education"
EDUCATION_LEVELS = {
    "tertiary": HIGH_EDUCATION,
    "secondary": "medium education",
    "primary": "low education",
}
EDUCATION_GROUPS = tuple(EDUCATION_LEVELS.values())
UNKNOWN = "unknown"

TEXT_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content string"
BINARY_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
REVISIONS_SCHEMA = (
    "revision_id bigint, destination string, destination_code string, origin string, "
    "origin_code string, year int, total double, male double, female double, "
    "withdrawn boolean, published_at timestamp_ntz, received_at timestamp_ntz"
)
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, education_group string, "
    "male_ratio double, female_ratio double"
)
