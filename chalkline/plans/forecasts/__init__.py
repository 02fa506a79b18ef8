"""Models fitted to historical schedules: class size, risk, department, room clusters and demand."""
