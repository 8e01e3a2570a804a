"""Production model monitoring: model quality once labels mature, and score and feature drift."""
