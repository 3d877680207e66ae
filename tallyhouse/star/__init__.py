"""The star schema: one fact table and the card, merchant and customer dimensions."""
