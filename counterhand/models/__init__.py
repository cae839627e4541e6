"""Model training and inference on Spark. Only fixed-size weights are collected to the driver."""
