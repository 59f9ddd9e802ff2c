"""Schemas of the feeds and of the stored state, and the file-name patterns.

Billing reports and allocation rules arrive as headered CSV files whose
columns are bound by position. The column names and types below are the
export formats the jobs accept; the state tables are what the jobs keep
between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 65 columns of a billing report export, in file order, with their types.
BILLING_REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("invoiceId", T.StringType()),
    ("previousInvoiceId", T.StringType()),
    ("billingAccountId", T.StringType()),
    ("billingAccountName", T.StringType()),
    ("billingProfileId", T.StringType()),
    ("billingProfileName", T.StringType()),
    ("invoiceSectionId", T.StringType()),
    ("invoiceSectionName", T.StringType()),
    ("resellerName", T.StringType()),
    ("resellerMpnId", T.StringType()),
    ("costCenter", T.StringType()),
    ("billingPeriodEndDate", T.StringType()),
    ("billingPeriodStartDate", T.StringType()),
    ("servicePeriodEndDate", T.DateType()),
    ("servicePeriodStartDate", T.DateType()),
    ("date", T.DateType()),
    ("serviceFamily", T.StringType()),
    ("productOrderId", T.StringType()),
    ("productOrderName", T.StringType()),
    ("consumedService", T.StringType()),
    ("meterId", T.StringType()),
    ("meterName", T.StringType()),
    ("meterCategory", T.StringType()),
    ("meterSubCategory", T.StringType()),
    ("meterRegion", T.StringType()),
    ("ProductId", T.StringType()),
    ("ProductName", T.StringType()),
    ("SubscriptionId", T.StringType()),
    ("subscriptionName", T.StringType()),
    ("publisherType", T.StringType()),
    ("publisherId", T.StringType()),
    ("publisherName", T.StringType()),
    ("resourceGroupName", T.StringType()),
    ("ResourceId", T.StringType()),
    ("resourceLocation", T.StringType()),
    ("location", T.StringType()),
    ("effectivePrice", T.DoubleType()),
    ("quantity", T.IntegerType()),
    ("unitOfMeasure", T.StringType()),
    ("chargeType", T.StringType()),
    ("billingCurrency", T.StringType()),
    ("pricingCurrency", T.StringType()),
    ("costInBillingCurrency", T.DoubleType()),
    ("costInPricingCurrency", T.DoubleType()),
    ("costInUsd", T.DoubleType()),
    ("paygCostInBillingCurrency", T.DoubleType()),
    ("paygCostInUsd", T.DoubleType()),
    ("exchangeRatePricingToBilling", T.DoubleType()),
    ("exchangeRateDate", T.DateType()),
    ("isAzureCreditEligible", T.BooleanType()),
    ("serviceInfo1", T.StringType()),
    ("serviceInfo2", T.StringType()),
    ("additionalInfo", T.StringType()),
    ("tags", T.StringType()),
    ("PayGPrice", T.StringType()),
    ("frequency", T.StringType()),
    ("term", T.StringType()),
    ("reservationId", T.StringType()),
    ("reservationName", T.StringType()),
    ("pricingModel", T.StringType()),
    ("unitPrice", T.StringType()),
    ("costAllocationRuleName", T.StringType()),
    ("benefitId", T.DoubleType()),
    ("benefitName", T.StringType()),
    ("provider", T.StringType()),
]

BILLING_REPORT_COLUMNS: list[str] = [name for name, _ in BILLING_REPORT_FIELDS]

BILLING_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in BILLING_REPORT_FIELDS]
)

# The header of an allocation rule file, in file order.
RULE_FILE_HEADER: list[str] = [
    "SubscriptionName",
    "ResourceGroup",
    "Resource",
    "Value Stream",
    "Projects",
    "Allocation %",
]

# The same six fields as the jobs name them once read.
RULE_COLUMNS: list[str] = [
    "subscription_name",
    "resource_group",
    "resource_name",
    "value_stream",
    "projects",
    "allocation_pct",
]

RULE_FILE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RULE_FILE_HEADER]
)

RULE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RULE_COLUMNS]
)

# Column carrying the name of the file a row was delivered in.
SOURCE_FILE = "source_file"

# Version of a row: the date encoded in its file name.
VERSION = "latestDate"

# The three billing columns allocation needs.
DAY = "servicePeriodEndDate"
GROUP = "resourceGroupName"
COST = "costInBillingCurrency"
ALLOCATION_COLUMNS: list[str] = [DAY, GROUP, COST]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(DAY, T.DateType(), True),
        T.StructField(GROUP, T.StringType(), True),
        T.StructField(COST, T.DoubleType(), True),
        T.StructField(VERSION, T.DateType(), True),
    ]
)

TOTAL = "TotalBilling"

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField(GROUP, T.StringType(), True),
        T.StructField(TOTAL, T.DoubleType(), True),
    ]
)

CURRENT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("subscription_name", T.StringType(), True),
        T.StructField("resource_group", T.StringType(), True),
        T.StructField("resource_name", T.StringType(), True),
        T.StructField("value_stream", T.StringType(), True),
        T.StructField("projects", T.StringType(), True),
        T.StructField("allocation_pct", T.DoubleType(), True),
        T.StructField(VERSION, T.DateType(), True),
    ]
)

ALLOCATION_SCHEMA = T.StructType(
    CURRENT_RULES_SCHEMA.fields
    + [
        T.StructField(TOTAL, T.DoubleType(), True),
        T.StructField("Allocation", T.DoubleType(), True),
    ]
)

# File-name patterns. The first capture group is the version as yyyyMMdd.
# A billing report is named <ingest yyyyMMdd>-Billing-Report-<report yyyyMMdd>.csv
# and its version is the report date; a rule file is <yyyyMMdd>-Project-Allocation.csv.
BILLING_VERSION_PATTERN = r"-Billing-Report-(\d{8})\.csv"
RULE_VERSION_PATTERN = r"(\d{8})-Project-Allocation\.csv"
INGEST_DATE_PATTERN = r"^(\d{8})"

# Share keyword that splits 100 percent evenly over a rule's projects.
EQUAL_SHARE = "Equal"
PROJECT_SEPARATOR = ";"
