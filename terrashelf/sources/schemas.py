"""DDL schemas for the archive tables."""

_EXTENT_TYPE = "struct<spatial: array<double>, temporal: array<string>>"

# Settings shared by all products. Contains exactly one row.
SITE_CONFIG_SCHEMA = f"""
    bucket string, base_url string, root_catalog string, homepage string, contact_name string,
    license struct<name: string, short_name: string, copyright: string>, extent {_EXTENT_TYPE}
"""

# The product list, ordered by ord.
PRODUCT_CONFIG_SCHEMA = f"""
    ord bigint, name string, prefix string, product_suite string, description string,
    keywords array<string>, version string,
    providers array<struct<name: string, roles: array<string>, url: string>>,
    extent {_EXTENT_TYPE}, catalog_structure array<string>
"""

# Tile grid features. For duplicate labels, the highest ord takes precedence.
GRID_FEATURES_SCHEMA = """
    ord bigint, source string, properties struct<label: string, mgrs: string>,
    geometry struct<type: string, coordinates: array<array<array<double>>>>
"""

# The bucket inventory, one row per object version. last_modified is a timestamp string.
OBJECT_INVENTORY_SCHEMA = """
    object_key string, version_id string, bucket string, size_bytes bigint, last_modified string, etag string
"""

# One row per dataset metadata upload, and the sort columns that determine the latest. Partners assign their own IDs.
DATASET_DOCS_SCHEMA = (
    "upload_id bigint, object_key string, uploaded_at timestamp, yaml_text string"
)
UPLOAD_ORDER_COLUMNS = ("uploaded_at", "upload_id")

# Operator-defined CRS codes, each with a PROJ string or WKT definition. The highest ord takes precedence.
CRS_CODES_SCHEMA = "ord bigint, code string, definition string"

# Every version of the published catalog files.
CATALOG_DOCS_SCHEMA = (
    "write_id bigint, catalog_key string, written_at timestamp, body string"
)

# Operator-supplied text files, one row per line. list_kind is "keys" or "urls".
KEY_LISTS_SCHEMA = "list_id bigint, list_kind string, line_no bigint, line string"

# "Object created" messages, one row per delivery to the converter.
QUEUE_MESSAGES_SCHEMA = """
    delivery_id bigint, message_id bigint, invocation_id bigint, sent_at timestamp, received_at timestamp,
    receive_count int, body string
"""

# One row per function invocation, with its base64-encoded log. run_id groups the invocations of a benchmark run.
FUNCTION_LOGS_SCHEMA = """
    invocation_id bigint, run_id bigint, function_name string, memory_mb int, invoked_at timestamp,
    log_result string
"""

# Landed download statistics, one JSON file per feed and period.
USAGE_FILES_SCHEMA = "feed_id bigint, file_key string, landed_at timestamp, body string"

# Fetched statistics files that have not been landed yet.
STATS_FETCHES_SCHEMA = """
    fetch_id bigint, feed_id bigint, period_kind string, fetched_at timestamp, http_status int, body string
"""

# Snapshots of map service capabilities documents.
CAPABILITY_DOCS_SCHEMA = (
    "snapshot_id bigint, service_url string, fetched_at timestamp, xml_text string"
)

TABLE_SCHEMAS = {
    "site_config": SITE_CONFIG_SCHEMA,
    "product_config": PRODUCT_CONFIG_SCHEMA,
    "grid_features": GRID_FEATURES_SCHEMA,
    "object_inventory": OBJECT_INVENTORY_SCHEMA,
    "dataset_docs": DATASET_DOCS_SCHEMA,
    "partner_docs": DATASET_DOCS_SCHEMA,
    "crs_codes": CRS_CODES_SCHEMA,
    "catalog_docs": CATALOG_DOCS_SCHEMA,
    "key_lists": KEY_LISTS_SCHEMA,
    "queue_messages": QUEUE_MESSAGES_SCHEMA,
    "function_logs": FUNCTION_LOGS_SCHEMA,
    "usage_files": USAGE_FILES_SCHEMA,
    "stats_fetches": STATS_FETCHES_SCHEMA,
    "capability_docs": CAPABILITY_DOCS_SCHEMA,
}
