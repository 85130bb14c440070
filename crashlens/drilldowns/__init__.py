"""Detail rows and subtotals for tracing standard report metrics back to their source records."""
