"""rinkflow.plans"""
