"""Sources: declared sheet tables and the workbook decoder."""
