"""Room occupancy of published sections: time, inventory and seat utilization."""
