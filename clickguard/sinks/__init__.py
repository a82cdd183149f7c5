"""Stores and sinks: the ban list, the access log and the console preview."""

from clickguard.sinks.versioned import VersionedTable, TableExistsError
from clickguard.sinks.ban_list import BanList
from clickguard.sinks.access_log import AccessLog
from clickguard.sinks.console import preview

__all__ = ["VersionedTable", "TableExistsError", "BanList", "AccessLog", "preview"]
