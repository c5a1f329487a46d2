"""Jobs that load detections into the airings lake table and report on them."""
