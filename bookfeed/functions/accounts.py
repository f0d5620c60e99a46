"""Column expressions for account paths, such as ``Assets:Somebank:Checking``, and posting metadata."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.functions.text import ColumnOrName, as_column

# Default account for entries whose payee has no history.
PLACEHOLDER_ACCOUNT = "Expenses:Misc"
# Fee accounts are named with this prefix followed by the bank name.
FEE_ACCOUNT_PREFIX = "Expenses:Finance:"
# Metadata tag that links a posting to its source statement row.
ID_TAG = "csvid"


def is_on(account: ColumnOrName, parent: ColumnOrName) -> Column:
    """Check whether the account is ``parent`` or one of its subaccounts."""
    colon = F.lit(":")
    return F.startswith(F.concat(account, colon), F.concat(parent, colon))


def account_depths(account: ColumnOrName) -> Column:
    """Return the sequence from 1 to the number of segments in the account path."""
    return F.sequence(F.lit(1), F.size(F.split(account, ":")))


def ancestor_at_depth(account: ColumnOrName, depth: ColumnOrName) -> Column:
    """Truncate the account path to its first ``depth`` segments."""
    return F.call_function(
        "substring_index", as_column(account), F.lit(":"), as_column(depth)
    )


def account_hierarchy(account: ColumnOrName) -> Column:
    """Return the account's ancestors from the root down, followed by the account itself."""
    return F.transform(
        account_depths(account), lambda depth: ancestor_at_depth(account, depth)
    )


def leaf_name(account: ColumnOrName) -> Column:
    """Return the last segment of the account path."""
    return F.substring_index(account, ":", -1)


def is_own_account(account: ColumnOrName) -> Column:
    """Check whether the account is an asset or liability, and so could have bank statements."""
    account = as_column(account)
    return account.startswith("Assets:") | account.startswith("Liabilities:")


def is_expense(account: ColumnOrName) -> Column:
    """Check whether the account is a subaccount of ``Expenses``."""
    return as_column(account).startswith("Expenses:")


def is_fee(account: ColumnOrName) -> Column:
    """Check whether the account is a bank fee account."""
    return as_column(account).startswith(FEE_ACCOUNT_PREFIX)


def is_categorized_expense(account: ColumnOrName) -> Column:
    """Check whether the account is a user-assigned expense account, excluding the placeholder and fee accounts."""
    return (
        is_expense(account)
        & ~is_fee(account)
        & (as_column(account) != PLACEHOLDER_ACCOUNT)
    )


def _has_tag_value(item: Column, tag: str) -> Column:
    return (item["tag"] == tag) & item["val"].isNotNull()


def get_meta_value(meta: ColumnOrName, tag: str = ID_TAG) -> Column:
    """Return a posting's last non-null value for a metadata tag, or null if there is none."""
    return F.try_element_at(
        F.filter(meta, lambda item: _has_tag_value(item, tag)), F.lit(-1)
    )["val"]


def set_meta_value(meta: ColumnOrName, value: Column, tag: str = ID_TAG) -> Column:
    """Return the metadata with the item that :func:`get_meta_value` reads updated to ``value``."""
    last_index = F.array_max(
        F.transform(meta, lambda item, index: F.when(_has_tag_value(item, tag), index))
    )
    return F.transform(
        meta,
        lambda item, index: F.when(
            index == last_index, item.withField("val", value)
        ).otherwise(item),
    )
