"""Writers for exports, reports and incremental tables. None of them deletes files."""
