"""Rule-based supplier scoring, activeness and lifecycle segmentation."""
