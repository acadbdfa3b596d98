"""Reading and writing click data: JSON Lines exports, tab-separated lines, text reports."""
