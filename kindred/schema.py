"""Column names, tracked event types and fixed schemas shared by the job."""

from pyspark.sql import types as T

# The four clickstream event types that feed the ratings, compared exactly
# (case-sensitive, no trimming). Page views carry a page path, the other three a SKU.
PAGEVIEW = "pageview"
ADD_TO_CART = "addToCart"
REMOVED_FROM_CART = "removedFromCart"
PURCHASE = "purchase"
TRACKED_EVENT_TYPES = (PAGEVIEW, ADD_TO_CART, REMOVED_FROM_CART, PURCHASE)
SKU_EVENT_TYPES = (PURCHASE, ADD_TO_CART, REMOVED_FROM_CART)

CATALOG_COLUMNS = ("seq", "sku", "product_url", "name", "category", "brand", "price")
CATALOG_REQUIRED = ("sku", "product_url", "name")
JOURNEY_COLUMNS = ("seq", "clientId", "eventType", "eventData", "dateHourMinute")
JOURNEY_REQUIRED = ("clientId", "eventType", "eventData", "dateHourMinute")

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

JOURNEY_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("clientId", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("eventData", T.StringType()),
        T.StructField("dateHourMinute", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RELATED_ENTRY = T.StructType(
    [T.StructField("sku", T.StringType()), T.StructField("name", T.StringType())]
)
RELATED_MAP = T.MapType(T.StringType(), RELATED_ENTRY)
NESTED_RELATED_SCHEMA = T.StructType(
    [T.StructField("sku", T.StringType()), T.StructField("related", RELATED_MAP)]
)
