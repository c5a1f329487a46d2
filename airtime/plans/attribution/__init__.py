"""TV attribution: matching visits to airings, measuring response time and assigning credit."""
