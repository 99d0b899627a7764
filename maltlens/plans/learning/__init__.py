"""Models trained on the reviews: style and score prediction, taste clusters and topics."""
