"""rinkflow.sources"""
