"""rinkflow.sinks"""
