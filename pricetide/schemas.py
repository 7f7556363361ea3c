"""Table schemas, column lists and fixed values shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Price-list CSV header names that every price-list file must carry, in the
# order of the parsed price table, each with the column it is stored in.
REQUIRED_PRICE_COLUMNS: list[tuple[str, str]] = [
    ("SKU", "sku"),
    ("OfferTermCode", "offer_term_code"),
    ("RateCode", "rate_code"),
    ("TermType", "term_type"),
    ("PriceDescription", "price_description"),
    ("EffectiveDate", "effective_date"),
    ("StartingRange", "starting_range"),
    ("EndingRange", "ending_range"),
    ("Unit", "unit"),
    ("PricePerUnit", "price_per_unit"),
    ("Currency", "currency"),
    ("RelatedTo", "related_to"),
    ("LeaseContractLength", "lease_contract_length"),
    ("PurchaseOption", "purchase_option"),
    ("OfferingClass", "offering_class"),
    ("Product Family", "product_family"),
    ("serviceCode", "service_code"),
    ("Location", "location"),
    ("Location Type", "location_type"),
    ("Instance Type", "instance_type"),
    ("Current Generation", "current_generation"),
    ("Instance Family", "instance_family"),
    ("vCPU", "vcpu"),
    ("Physical Processor", "physical_processor"),
    ("Clock Speed", "clock_speed"),
    ("Memory", "memory"),
    ("Storage", "storage"),
    ("Network Performance", "network_performance"),
    ("Processor Architecture", "processor_architecture"),
    ("Tenancy", "tenancy"),
    ("Operating System", "operating_system"),
    ("License Model", "license_model"),
    ("GPU", "gpu"),
    ("GPU Memory", "gpu_memory"),
    ("instanceSKU", "instance_sku"),
    ("MarketOption", "market_option"),
    ("Normalization Size Factor", "normalization_size_factor"),
    ("Physical Cores", "physical_cores"),
    ("Processor Features", "processor_features"),
    ("Region Code", "region_code"),
    ("serviceName", "service_name"),
]

REQUIRED_HEADER_NAMES = [name for name, _ in REQUIRED_PRICE_COLUMNS]

# The 39 text columns of a parsed price row, in stored order.
PRICE_TEXT_COLUMNS = [col for _, col in REQUIRED_PRICE_COLUMNS
                      if col not in ("effective_date", "price_per_unit")]

# Regions a spot sync fetches, in fetch order; earlier regions win ties.
FETCH_REGIONS = ["us-east-1", "us-east-2", "us-west-1", "us-west-2"]

# Ledger search label of the regular hourly spot job.
MAIN_SEARCH = "GpuMlMain"

# Instance-type prefixes of the tracked GPU families.
GPU_FAMILY_PREFIXES = ["p4", "p3", "g3", "g4", "g5", "g5g"]

# A spot observation: rows equal in these five columns are repeats.
SPOT_OBSERVATION_KEY = ["ts", "availability_zone", "instance_type", "product_description", "price"]
SPOT_SERIES_KEY = ["availability_zone", "instance_type", "product_description"]

# Contract-term groups of on-demand prices.
# Eleven columns of the price-cut reports.
PRICE_GROUP_KEY11 = ["instance_type", "unit", "price_description", "term_type", "lease_contract_length",
                     "purchase_option", "offering_class", "current_generation", "tenancy",
                     "operating_system", "license_model"]
# Ten columns of the changed-group history (no description).
PRICE_GROUP_KEY10 = [c for c in PRICE_GROUP_KEY11 if c != "price_description"]
# Seven columns that define a price group of the daily reports.
PRICE_GROUP_KEY7 = ["instance_type", "tenancy", "operating_system", "license_model", "purchase_option",
                    "offering_class", "lease_contract_length"]
# Values hashed into a price group key; purchase_option appears twice on purpose.
PRICE_GROUP_HASH_FIELDS = ["instance_type", "tenancy", "operating_system", "license_model",
                           "purchase_option", "offering_class", "purchase_option", "lease_contract_length"]
CONTRACT_TERM_COLUMNS = ["term_type", "lease_contract_length", "purchase_option", "offering_class",
                         "current_generation", "tenancy", "operating_system", "license_model"]

SPOT_PRICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("availability_zone", T.StringType()),
    T.StructField("instance_type", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("price", T.DecimalType(19, 5)),
])

SPOT_ITEM = T.StructType([
    T.StructField("observed_at", T.StringType()),
    T.StructField("availability_zone", T.StringType()),
    T.StructField("instance_type", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("price", T.StringType()),
])

SPOT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("next_token", T.StringType()),
    T.StructField("spot_price_history", T.ArrayType(SPOT_ITEM)),
])

QUERY_RUNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("search", T.StringType()),
])

PRICE_FILES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("header", T.StringType()),
    T.StructField("url", T.StringType()),
])

PRICE_ROWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

ON_DEMAND_PRICES = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("created_at", T.TimestampType()),
     T.StructField("file_id", T.LongType()),
     T.StructField("row_id", T.LongType()),
     T.StructField("effective_date", T.DateType()),
     T.StructField("price_per_unit", T.DecimalType(19, 2))]
    + [T.StructField(c, T.StringType()) for c in PRICE_TEXT_COLUMNS])

INSTANCE_TYPES = T.StructType([
    T.StructField("instance_type", T.StringType()),
    T.StructField("current_generation", T.BooleanType()),
    T.StructField("vcpus", T.IntegerType()),
    T.StructField("memory_mib", T.LongType()),
    T.StructField("gpus", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("memory_mib", T.IntegerType()),
    ]))),
    T.StructField("processor_architectures", T.ArrayType(T.StringType())),
    T.StructField("hypervisor", T.StringType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])

OFFER_INDEX_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "spot_prices": SPOT_PRICES,
    "spot_pages": SPOT_PAGES,
    "query_runs": QUERY_RUNS,
    "price_files": PRICE_FILES,
    "price_rows": PRICE_ROWS,
    "on_demand_prices": ON_DEMAND_PRICES,
    "instance_types": INSTANCE_TYPES,
    "watchlists": WATCHLISTS,
    "offer_index_docs": OFFER_INDEX_DOCS,
}
